-- Adds normalized_score to a relation `kept`, per `run`. Scaling before the division keeps an
-- exact half exact, so that it rounds up.
WITH spread AS (
    SELECT *, engagement_score - min(engagement_score) OVER of_run AS lead,
           max(engagement_score) OVER of_run - min(engagement_score) OVER of_run AS span
    FROM kept
    WINDOW of_run AS (PARTITION BY run)
)
SELECT * EXCLUDE (lead, span),
       CASE WHEN span > 0 THEN floor(lead * 10000 / span + 0.5) / 10000 ELSE 0 END
           AS normalized_score
FROM spread
