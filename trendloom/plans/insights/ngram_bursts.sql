WITH audiences AS ${daily_audiences},
weeks AS (
    SELECT *, search_date - unnest(range(1, 8))::INT AS earlier_date
    FROM audiences
    WHERE num_users >= 5 AND search_date BETWEEN DATE '2024-01-24' AND DATE '2024-01-30'
), filled AS (
    SELECT weeks.*, coalesce(audiences.num_users, 0) AS earlier_users
    FROM weeks
    LEFT JOIN audiences ON audiences.ngram = weeks.ngram AND audiences.search_date = earlier_date
)
SELECT search_date, ngram, num_users, avg(earlier_users) AS baseline,
       (num_users - baseline) / greatest(stddev_pop(earlier_users), 1) AS z_score
FROM filled
GROUP BY search_date, ngram, num_users
HAVING 7 * num_users >= 3 * sum(earlier_users)
