import math

import duckdb
import numpy as np
import pytest

from tests.comparing import assert_results_equal, sorted_rows
from tests.llm.corpora import table, with_conflicting_columns
from trendloom.llm import search
from trendloom.llm.queries import QUANTISED_NEIGHBOURS_SQL, quantised_neighbours
from trendloom.llm.search import SEGMENT_LENGTHS, nearest_neighbours, segment_statistics


def make_vectors(spark, rows, element_type="double"):
    return table(spark, rows, f"vec_id long, embedding array<{element_type}>")


def test_inner_product_upper_bounds_tighten_from_coarse_to_fine():
    vectors = np.random.default_rng(0).normal(size=(40, 75))
    statistics = [segment_statistics(vectors, length) for length in SEGMENT_LENGTHS]
    bounds = [matrix @ matrix.T for matrix in (*statistics, vectors)]
    assert all(
        (coarse >= fine - 1e-9).all() for coarse, fine in zip(bounds, bounds[1:])
    )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_blocked_search_matches_brute_force_with_ties(spark, metric):
    matrix = np.random.default_rng(1).integers(-3, 4, size=(1200, 19))
    matrix[::3] = matrix[0]
    vectors = make_vectors(spark, enumerate(matrix.tolist()), "int")
    actual = nearest_neighbours(
        vectors.where("vec_id % 20 = 0"), vectors, 4, metric, 25, 600
    )

    expected = []
    for query_id in range(0, len(matrix), 20):
        distances = ((matrix - matrix[query_id]) ** 2).sum(axis=1)
        scores = -distances if metric == "euclidean" else matrix @ matrix[query_id]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    assert sorted_rows(actual) == expected


def test_prunes_most_candidate_pairs_for_smooth_vectors(spark, monkeypatch):
    random_walks = np.random.default_rng(2).normal(size=(6000, 64)).cumsum(axis=1)
    block = make_vectors(spark, enumerate(random_walks.tolist())).toArrow()
    exact_scores = search._exact_scores
    pair_counts = []

    def exact_scores_spy(queries, candidates, row_indices, col_indices):
        pair_counts.append(len(row_indices))
        return exact_scores(queries, candidates, row_indices, col_indices)

    monkeypatch.setattr(search, "_exact_scores", exact_scores_spy)
    assert len(search._search_tile(block[:50], block, 5, "euclidean")) == 250
    assert sum(pair_counts) < 0.1 * 50 * 6000


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    vectors = make_vectors(
        spark,
        [
            (0, [1.0, 2.0]),
            *[(1, [0.5, 0.0])] * 2,
            (2, [0.0, 0.0]),
            (3, [9.0]),
            (4, []),
            (5, []),
        ]
        + [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 6)],
    )
    queries = with_conflicting_columns(vectors.where("vec_id NOT IN (1, 2, 5)"))
    assert sorted_rows(
        nearest_neighbours(queries, with_conflicting_columns(vectors))
    ) == [
        (0, 1, 1, 0.5),
        (0, 2, 1, 0.5),
        (0, 3, 2, 0.0),
        (4, 1, 5, 0.0),
    ]
    assert sorted_rows(nearest_neighbours(vectors, vectors.limit(0))) == []
    assert sorted_rows(nearest_neighbours(vectors.limit(0), vectors)) == []


def test_quantised_neighbours_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(QUANTISED_NEIGHBOURS_SQL).to_arrow_table()
    assert_results_equal(quantised_neighbours(spark, sample_dir), expected)
