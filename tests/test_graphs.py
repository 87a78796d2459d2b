import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import run_sql, sorted_rows
from tests.datasets import conversion_row, search_row, write_sources
from trendloom.operators.communities import louvain
from trendloom.operators.graphs import (
    with_reverse_links,
    connected_components,
    hops_to_targets,
    page_rank,
)
from trendloom.plans.graphs import rewrites
from trendloom.plans.graphs.words import token_communities


@pytest.fixture
def links_of(spark):
    def make_links(pairs):
        weighted_links = [(*pair, 1)[:3] for pair in pairs]
        return spark.createDataFrame(weighted_links, "src int, dst int, weight bigint")

    return make_links


def groups(node_labels):
    members = defaultdict(set)
    for node, label in node_labels:
        members[label].add(node)
    return sorted(members.values(), key=min)


def test_connected_components_of_long_chain_star_and_pair(links_of):
    chain = [(n, n + 1) for n in range(300)]
    star = [(n, 400) for n in range(401, 450)]
    components_df = connected_components(
        links_of([*chain, *star, (500, 501), (501, 500)])
    )
    assert groups(sorted_rows(components_df)) == [
        set(range(301)),
        set(range(400, 450)),
        {500, 501},
    ]


def test_hop_counts_match_bfs_on_long_chain_with_branches_and_cycles(spark, links_of):
    pairs = [(n + 1, n) for n in range(200)] + [(150, 20), (20, 150), (90, 301), (0, 5)]
    pairs += [(301, 302), (302, 303), (303, 301), (400, 401)]
    expected, frontier = {0: 0}, [0]
    for node in frontier:
        for src in [src for src, dst in pairs if dst == node and src not in expected]:
            expected[src] = expected[node] + 1
            frontier.append(src)
    assert (
        dict(
            sorted_rows(hops_to_targets(links_of(pairs), spark.sql("SELECT 0 AS node")))
        )
        == expected
    )


def test_chain_traversal_uses_numeric_ids_and_stops_at_conversion(
    spark, tmp_path, monkeypatch
):
    calls = []

    def spy_hops_to_targets(links, targets):
        calls.append((dict(links.dtypes)["src"], links.count(), targets.count()))
        return hops_to_targets(links, targets)

    monkeypatch.setattr(rewrites, "hops_to_targets", spy_hops_to_targets)
    source_dir = write_sources(
        tmp_path,
        search_history=[
            search_row(2 - n / 60, "u", text, text) for n, text in enumerate("abcde")
        ]
        * 2,
        saved=[conversion_row(1, "u", item) for item in "cd"],
    )
    steps = sorted_rows(rewrites.steps_to_conversion(spark, source_dir))
    assert steps == list(zip("abcde", [2, 1, 0, 0, None], ["b", "c", None, None, None]))
    assert calls == [("bigint", 2, 1)]


def test_page_rank_with_sharded_hub_and_dangling_nodes(spark, links_of):
    rng = random.Random(1)
    pairs = {(0, n) for n in range(1, 30)} | {(rng.randrange(15), n) for n in range(30)}
    links = [(src, dst, rng.randint(1, 5)) for src, dst in sorted(pairs)]
    personalization = np.array([0.5, 0.25, 0.25] + [0.0] * 27)

    weights = np.zeros((30, 30))
    for src, dst, weight in links:
        weights[src, dst] = weight
    weights[weights.sum(axis=1) == 0] = personalization
    expected = personalization
    for _ in range(5):
        expected = 0.15 * personalization + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    nodes = spark.createDataFrame(
        enumerate(personalization.tolist()), "node int, seed double"
    )
    ranked_df = page_rank(links_of(links), nodes, iterations=5, links_per_shard=4)
    assert [score for *_, score in sorted_rows(ranked_df)] == pytest.approx(
        expected, rel=1e-12
    )


def test_louvain_separates_sparsely_connected_cliques(links_of):
    cliques = [set(range(start, start + 6)) for start in (0, 10, 20)]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)]
    communities_df = louvain(
        with_reverse_links(links_of([*pairs, (0, 10), (11, 20), (30, 31)]))
    )
    assert groups(sorted_rows(communities_df.select("node", "community"))) == [
        *cliques,
        {30, 31},
    ]


def test_token_communities_cover_linked_tokens_with_high_modularity(spark, sample_dir):
    sql = "SELECT words[1] a, words[2] b, num_occurrences FROM ${phrase_occurrences}"
    links = sorted_rows(run_sql(sample_dir, f"{sql} WHERE n = 2 AND a <> b"))
    strengths = Counter()
    for src, dst, weight in links:
        strengths.update({src: weight, dst: weight})

    actual = sorted_rows(token_communities(spark, sample_dir))
    assert [(token, strength) for token, _, strength in actual] == sorted(
        strengths.items()
    )
    community_by_token = {token: label for token, label, _ in actual}
    communities = groups(community_by_token.items())
    assert all(
        community_by_token[min(members)] == min(members) for members in communities
    )

    total = strengths.total()
    internal_fraction = (
        sum(
            2 * weight
            for a, b, weight in links
            if community_by_token[a] == community_by_token[b]
        )
        / total
    )
    null_model_fraction = sum(
        (sum(strengths[t] for t in members) / total) ** 2 for members in communities
    )
    assert internal_fraction - null_model_fraction >= 0.35


def test_empty_logs_produce_no_communities(spark, empty_dir):
    assert sorted_rows(token_communities(spark, empty_dir)) == []
