"""Evaluate the models on holdout data or on synthetic logs with known structure."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LocalLDAModel

from tests.comparing import run_sql, sorted_rows
from tests.datasets import conversion_row, search_row, write_sources
from trendloom.operators.neighbours import cosine_neighbours
from trendloom.operators.phrases import explode_ngrams
from trendloom.plans.history.tables import clean_searches
from trendloom.plans.models.classifiers import (
    conversion_propensity,
    exclusion_lookalikes,
)
from trendloom.plans.models.forecasts import (
    fit_engagement_weights,
    ngram_audience_forecast,
)
from trendloom.plans.models.picks import personal_trend_picks, cluster_users_by_interest
from trendloom.plans.models.semantics import (
    query_topics,
    token_neighbours,
    build_word_vectors,
)

THEMES = [
    "wool fleece parka mittens beanie thermal".split(),
    "linen bikini sandals sarong raffia kaftan".split(),
    "satin gown sequin clutch heels velvet".split(),
]
THEME_BY_WORD = {
    word: theme_id for theme_id, words in enumerate(THEMES) for word in words
}


@pytest.fixture(scope="module")
def themed_dir(tmp_path_factory):
    """Write a search log with one theme per user, plus a few blank, anonymous or misspelt searches."""
    rng = random.Random(0)
    searches = [
        search_row(
            user % 48 + step / 60,
            f"u{user}",
            "i",
            " ".join(rng.sample(THEMES[user % 3], 2)),
        )
        for user in range(600)
        for step in range(1, 9)
    ]
    searches += [
        search_row(1, "u1", None, "42"),
        search_row(1, None, "i", "gown"),
        search_row(1, "u", "i", ""),
    ]
    searches.append(search_row(0, "u0", None, "flece"))
    return write_sources(tmp_path_factory.mktemp("themed"), search_history=searches)


def area_under_roc(scores, positives, negatives):
    counts = pd.DataFrame({"score": scores, "yes": positives, "no": negatives})
    counts = counts.groupby("score").sum()
    negatives_below = counts.no.cumsum() - counts.no / 2
    return (counts.yes * negatives_below).sum() / (counts.yes.sum() * counts.no.sum())


def test_propensity_auc_and_calibration_on_holdout(spark, sample_dir, tmp_path):
    scored = conversion_propensity(spark, sample_dir, f"{tmp_path}/model").toArrow()
    holdout_sql = """
        SELECT text, is_image_area, count(*), count(coalesce(clicked_at, saved_at))
        FROM ${attributed_searches}
        WHERE item_id IS NOT NULL AND created_at >= '2024-01-28'
        GROUP BY ALL
    """
    assert sorted_rows(scored.drop_columns("probability")) == sorted_rows(
        run_sql(sample_dir, holdout_sql)
    )

    scored_pdf = scored.to_pandas()
    num_unconverted = scored_pdf.num_searches - scored_pdf.num_converted
    assert (
        area_under_roc(
            scored_pdf.probability, scored_pdf.num_converted, num_unconverted
        )
        >= 0.6
    )
    assert np.average(
        scored_pdf.probability, weights=scored_pdf.num_searches
    ) == pytest.approx(
        scored_pdf.num_converted.sum() / scored_pdf.num_searches.sum(), abs=0.05
    )
    assert PipelineModel.load(f"{tmp_path}/model").stages


def test_propensity_does_not_leak_holdout_labels(spark, example_dir):
    predictions = conversion_propensity(spark, example_dir).toPandas()
    assert predictions.num_converted.sum() > 0
    assert predictions.probability.tolist() == pytest.approx([0.5] * len(predictions))


def test_lookalikes_rank_excluded_users_higher(spark, sample_dir):
    scored = exclusion_lookalikes(spark, sample_dir).toArrow()
    users_sql = """
        SELECT DISTINCT user_id, user_id IN (FROM excluded_user_ids) FROM ${known_user_searches}
    """
    assert sorted_rows(scored.drop_columns("score")) == sorted_rows(
        run_sql(sample_dir, users_sql)
    )
    scored_pdf = scored.to_pandas()
    assert (
        area_under_roc(scored_pdf.score, scored_pdf.is_listed, ~scored_pdf.is_listed)
        >= 0.8
    )


def test_lookalike_score_does_not_leak_own_label(spark, tmp_path):
    searches = [
        search_row(n, f"u{n}", None, "test hat" if n else None) for n in range(9)
    ]
    source_dir = write_sources(
        tmp_path, search_history=searches, excluded_user_ids=[(None,)]
    )
    before_exclusion = (
        exclusion_lookalikes(spark, source_dir).toPandas().set_index("user_id")
    )
    write_sources(tmp_path, excluded_user_ids=[("u1",)])
    after_exclusion = (
        exclusion_lookalikes(spark, source_dir).toPandas().set_index("user_id")
    )

    assert len(after_exclusion) == 9 and after_exclusion.score.between(0, 1).all()
    assert after_exclusion.score["u1"] == pytest.approx(before_exclusion.score["u1"])
    assert after_exclusion.score.sum() > before_exclusion.score.sum()


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_fitted_weights_match_numpy_least_squares(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    examples = np.array(
        sorted_rows(run_sql(source_dir, "FROM ${engagement_examples}")), dtype=float
    )
    design_matrix = np.column_stack([examples[:, :4], np.ones(len(examples))])
    terms = ["plain_clicks", "plain_saves", "area_clicks", "area_saves", "intercept"]
    weights = np.linalg.lstsq(design_matrix, examples[:, 4])[0]
    assert sorted_rows(fit_engagement_weights(spark, source_dir)) == [
        (term, pytest.approx(weight), len(examples))
        for term, weight in sorted(zip(terms, weights))
    ]


def test_weight_fitting_handles_collinear_features(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        search_history=[search_row(age, "u", "i", "wool hat") for age in (30, 5)],
        click_out=[conversion_row(1, "u", "i")],
    )
    weights = {
        term: weight
        for term, weight, _ in sorted_rows(fit_engagement_weights(spark, source_dir))
    }
    assert weights["plain_clicks"] + weights["intercept"] == pytest.approx(1)


def test_forecast_beats_last_value_baseline(spark, sample_dir):
    sql = """
        SELECT ngram, forecast_date,
               coalesce(max(num_users) FILTER (search_date = forecast_date), 0) AS actual_users,
               coalesce(max(num_users) FILTER (search_date = '2024-01-27'), 0) AS last_known
        FROM ${daily_audiences}, (SELECT DATE '2024-01-28' + unnest([0, 1, 2]) AS forecast_date)
        GROUP BY ngram, forecast_date
        HAVING sum(num_users) FILTER (search_date BETWEEN '2024-01-17' AND '2024-01-27') >= 20
    """
    expected = run_sql(sample_dir, sql).to_pandas()
    forecasts = ngram_audience_forecast(spark, sample_dir).toPandas()
    joined = forecasts.merge(expected)
    assert len(joined) == len(forecasts) == len(expected)
    mae = (
        joined[["forecast_users", "last_known"]]
        .sub(joined.actual_users, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_users < mae.last_known


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    baseline = [
        search_row(24 * day + 1, u, None, "wool hat")
        for day in range(3, 14)
        for u in "aab"
    ]
    spike = [search_row(49, f"u{n}", None, "wool hat") for n in range(50)]
    source_dir = write_sources(tmp_path, search_history=baseline + spike)
    forecasts = ngram_audience_forecast(spark, source_dir)
    assert [row[2:] for row in sorted_rows(forecasts)] == [
        (pytest.approx(2), n) for n in (50, 0, 0)
    ]


def searched_bigrams(source_dir, condition):
    sql = "SELECT DISTINCT user_id, ngram FROM ${clean_searches} JOIN ${text_bigrams} USING (text)"
    return run_sql(source_dir, f"{sql} WHERE {condition}").to_pandas()


def get_validated_picks_and_baseline(spark, source_dir):
    """Assert that picks are complete, unique and new to each user; return them with a popularity baseline."""
    train_bigrams = searched_bigrams(source_dir, "created_at < '2024-01-28'")
    user_counts = train_bigrams.groupby("ngram").size()
    candidates = (
        user_counts[user_counts >= 5]
        .sort_values(ascending=False, kind="stable")
        .index.tolist()
    )
    seen_by_user = (
        train_bigrams[train_bigrams.ngram.isin(candidates)]
        .groupby("user_id")
        .ngram.agg(set)
    )
    unseen_by_user = {
        user: [c for c in candidates if c not in seen]
        for user, seen in seen_by_user.items()
    }

    picks = sorted_rows(personal_trend_picks(spark, source_dir))
    baseline = [
        (u, rank, c)
        for u, unseen in unseen_by_user.items()
        for rank, c in enumerate(unseen[:10], 1)
    ]
    assert [pick[:2] for pick in picks] == sorted(pick[:2] for pick in baseline)
    assert all(ngram in unseen_by_user[user] for user, _, ngram in picks)
    assert len({(user, ngram) for user, _, ngram in picks}) == len(picks)
    return picks, baseline


def test_picks_beat_popularity_baseline_on_hit_rate(spark, sample_dir):
    holdout_pairs = set(
        searched_bigrams(sample_dir, "created_at >= '2024-01-28'").itertuples(
            index=False
        )
    )
    model_hits, baseline_hits = (
        len({user for user, _, ngram in picks if (user, ngram) in holdout_pairs})
        for picks in get_validated_picks_and_baseline(spark, sample_dir)
    )
    assert model_hits > baseline_hits


def test_user_with_few_unseen_candidates_gets_fewer_picks(spark, awkward_dir):
    picks, _ = get_validated_picks_and_baseline(spark, awkward_dir)
    assert sum(user == "shared" for user, _, _ in picks) < 10


def test_clusters_users_by_interest_on_small_dataset(spark, tmp_path):
    winter = ["wool hat", "fur coat", "ski boots"]
    summer = ["linen top", "straw bag"]
    user_queries = [winter] * 5 + [summer] * 9 + [winter[:2]]
    searches = [
        search_row(99, f"u{n}", None, text)
        for n, queries in enumerate(user_queries)
        for text in queries
    ]
    source_dir = write_sources(tmp_path, search_history=searches)
    search_ngrams = explode_ngrams(clean_searches(spark, source_dir))
    segments = cluster_users_by_interest(
        search_ngrams, num_segments=24, seed=0, max_iterations=5
    )
    assert sorted(
        size for _, size in sorted_rows(segments.groupBy("segment").count())
    ) == [1, 5, 9]


def test_topics_recover_synthetic_themes_and_count_all_searches(spark, themed_dir):
    report = query_topics(spark, themed_dir, num_topics=6, num_words=3).toPandas()
    search_counts = report.groupby("top_words").num_searches.sum()
    large_topics = search_counts[search_counts > 200].index
    themes = [{THEME_BY_WORD[word] for word in words.split()} for words in large_topics]
    assert all(len(theme) == 1 for theme in themes) and set.union(*themes) == {0, 1, 2}
    assert (report.num_searches.sum(), search_counts.sum()) == (4802, 4801)


@pytest.mark.parametrize("texts", [["hat", "red coat", "42"], ["42", "xl"]])
def test_topics_count_all_searches_on_small_dataset(spark, tmp_path, texts):
    searches = [search_row(1, text, None, text) for text in texts]
    report = query_topics(
        spark, write_sources(tmp_path, search_history=searches), passes=2
    )
    report_pdf = report.toPandas()
    assert report_pdf.num_searches.sum() == len(texts)
    assert report_pdf.dropna().num_searches.sum() == len(
        {"hat", "red coat"} & set(texts)
    )


def test_topic_inference_runs_once_per_token_set(spark, tmp_path, monkeypatch):
    original_transform = LocalLDAModel.transform
    input_row_counts = []

    def spy_transform(model, df):
        input_row_counts.append(df.count())
        return original_transform(model, df)

    monkeypatch.setattr(LocalLDAModel, "transform", spy_transform)
    searches = [
        search_row(age, "u", None, text)
        for age in (1, 30)
        for text in ("red hat", "hat red")
    ]
    report = query_topics(
        spark, write_sources(tmp_path, search_history=searches), passes=1
    )
    assert sorted_rows(report.select("num_searches")) == [(2,), (2,)]
    assert input_row_counts == [1]


def test_topic_is_null_only_for_searches_without_tokens(spark, sample_dir):
    report = query_topics(spark, sample_dir, passes=3).toPandas()
    sql = """
        SELECT count(*), count(*) FILTER (len(clean) > 0)
        FROM ${clean_searches} JOIN ${text_words} USING (text)
    """
    totals = report.num_searches.sum(), report.dropna().num_searches.sum()
    assert [totals] == sorted_rows(run_sql(sample_dir, sql))


def test_neighbours_come_from_the_same_theme(spark, themed_dir):
    neighbours = sorted_rows(token_neighbours(spark, themed_dir))
    theme_by_token = {**THEME_BY_WORD, "flece": THEME_BY_WORD["fleece"]}
    assert len(neighbours) == 5 * len(theme_by_token)
    assert all(
        theme_by_token[token] == theme_by_token[neighbour]
        for token, _, neighbour, _ in neighbours
    )


def test_all_cooccurring_tokens_have_neighbours(spark, sample_dir):
    sql = """
        SELECT DISTINCT unnest(clean) FROM ${clean_searches} JOIN ${text_words} USING (text)
        WHERE len(list_distinct(clean)) > 1
    """
    neighbours = token_neighbours(spark, sample_dir).toPandas()
    assert {token for (token,) in sorted_rows(run_sql(sample_dir, sql))} <= set(
        neighbours.token
    )
    assert neighbours.groupby("token").size().eq(5).all()


def expected_and_actual_neighbours(spark, vectors, **options):
    tokens = [
        {"token": f"t{n:04}", "vector": vector} for n, vector in enumerate(vectors)
    ]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = [
        (
            f"t{n:04}",
            rank,
            f"t{neighbour_idx:04}",
            pytest.approx(similarities[neighbour_idx]),
        )
        for n, similarities in enumerate(unit_vectors @ unit_vectors.T)
        for rank, neighbour_idx in enumerate(np.argsort(-similarities)[1:3], 1)
    ]
    vectors_df = spark.createDataFrame(pa.Table.from_pylist(tokens))
    return expected, sorted_rows(cosine_neighbours(vectors_df, 2, **options))


def test_single_block_neighbour_search_matches_brute_force(spark):
    expected, actual = expected_and_actual_neighbours(
        spark, np.random.default_rng(0).normal(size=(300, 4))
    )
    assert actual == expected


def test_multi_block_neighbour_search_has_high_recall(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 64)).repeat(30, axis=0) + rng.normal(
        0, 0.5, (3000, 64)
    )
    expected, actual = expected_and_actual_neighbours(spark, vectors, block_size=150)
    assert len(
        {row[::2] for row in expected} & {row[::2] for row in actual}
    ) >= 0.9 * len(expected)


def test_multi_block_neighbour_search_matches_brute_force(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 64))
    expected, actual = expected_and_actual_neighbours(spark, vectors, block_size=100)
    assert actual == expected


def test_word_vectors_are_independent_of_long_session_threshold(spark, themed_dir):
    searches = clean_searches(spark, themed_dir)
    expected = sorted_rows(build_word_vectors(searches, long_session=1))
    assert sorted_rows(build_word_vectors(searches)) == [
        (t, pytest.approx(vector)) for t, vector in expected
    ]


def test_neighbour_ties_are_broken_by_token_across_blocks(spark):
    tokens = [{"token": token, "vector": [0.1, 0.7, -0.3]} for token in "abcde"]
    vectors_df = spark.createDataFrame(pa.Table.from_pylist(tokens))
    assert sorted_rows(cosine_neighbours(vectors_df, 2, block_size=1)) == [
        (token, rank, neighbour, 1.0)
        for token in "abcde"
        for rank, neighbour in enumerate("abcde".replace(token, "")[:2], 1)
    ]


@pytest.mark.parametrize(
    "job",
    [
        conversion_propensity,
        exclusion_lookalikes,
        fit_engagement_weights,
        ngram_audience_forecast,
        personal_trend_picks,
        query_topics,
        token_neighbours,
    ],
)
def test_empty_logs_produce_no_rows(spark, empty_dir, job):
    assert sorted_rows(job(spark, empty_dir)) == []
