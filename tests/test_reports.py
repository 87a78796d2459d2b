"""Boundary tests for reports, using small synthetic datasets and hand-computed expected results."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import sorted_rows
from tests.datasets import hours_ago, conversion_row, search_row, write_sources
from trendloom.period import HOUR, PERIOD_END, Cadence
from trendloom.plans.audits import distortions, exclusions, freshness, profile
from trendloom.plans.insights import audiences, composition, momentum
from trendloom.plans.journeys import credit, sessions
from trendloom.plans.past_runs.validation import stored_run_drift
from trendloom.plans.vocabulary import phrases, tokens
from trendloom.plans.vocabulary.completions import search_completions

SECOND = 1 / 3600


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given searches and other source tables."""

    def run_job(job, searches=(), **tables):
        return job(spark, write_sources(tmp_path, search_history=searches, **tables))

    return run_job


def make_user_searches(num_users, text, age=5, item=None):
    """Return one search row with the given text for each user u0, u1, ..."""
    return [search_row(age, f"u{n}", item, text) for n in range(num_users)]


def test_freshness_status_changes_only_above_thresholds(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        search_history=make_user_searches(1, "hat", age=12),
        search_area_history=make_user_searches(1, "hat", age=12 + SECOND),
        click_out=[conversion_row(24, "u", "i")],
        saved=[conversion_row(24 + SECOND, "u", "i")],
    )
    statuses = freshness.source_freshness(
        spark, source_dir, Cadence(PERIOD_END, PERIOD_END, HOUR)
    )
    assert sorted_rows(statuses.select("source", "status")) == [
        ("click_out", "warn"),
        ("saved", "error"),
        ("search_area_history", "warn"),
        ("search_history", "pass"),
    ]


def test_exclusion_audit_distinguishes_exact_and_near_matches(report):
    searches = [
        search_row(3, user, None, None) for user in ("staff", "Staff ", "STAFF", None)
    ]
    excluded_users = [("staff",), ("staff",), ("STAFF",), (None,)]
    saves = [conversion_row(1, "staff", "i")]
    audit = report(
        exclusions.exclusion_audit,
        searches,
        saved=saves,
        excluded_user_ids=excluded_users,
    )
    assert sorted_rows(audit) == [
        ("STAFF", 1, 1, 0, hours_ago(3), 1),
        ("staff", 2, 1, 1, hours_ago(1), 1),
        (None, 1, 0, 0, None, 0),
    ]


def test_suspect_user_one_minute_window_is_end_exclusive(report):
    def make_burst(user, duration):
        last_search = (hours_ago(5) + duration, user, None, "hat", None, hours_ago(1))
        return [*[search_row(5, user, None, "hat")] * 29, last_search]

    searches = make_burst("in", timedelta(seconds=59.999999)) + make_burst(
        "out", timedelta(seconds=60)
    )
    searches += [
        search_row(age, f"h{n}", None, "hat")
        for n in (19, 20)
        for age in range(1, n + 1)
    ]
    assert sorted_rows(report(exclusions.suspect_users, searches)) == [
        ("h20", 20, 1, 20, False),
        ("in", 30, 30, 1, False),
    ]


def test_excluding_suspect_user_changes_rankings(report):
    searches = [
        *[search_row(5, "bot", "i", "tan bag")] * 30,
        search_row(5, "u", "i", "red coat"),
    ]
    clicks = [conversion_row(4, user, "i") for user in ("bot", "u")]
    assert sorted_rows(
        report(exclusions.suspect_user_impact, searches, click_out=clicks)
    ) == [
        ("red coat", 2, 1.0, 1, 1.0),
        ("tan bag", 1, 30.0, None, None),
    ]


def test_profile_counts_nulls_blanks_and_code_points(report):
    searches = [
        search_row(1, "u", None, text) for text in (None, "", "　", "😀😀", "😀😀")
    ]
    column_stats = {
        row[:2]: row[2:]
        for row in sorted_rows(report(profile.source_profile, searches))
    }
    assert len(column_stats) == 21
    assert column_stats["search_history", "text"] == (5, 1, 2, 3, 2, 2)
    assert column_stats["saved", "item_id"] == (0, 0, 0, 0, 0, None)


def test_drop_reason_is_first_matching_rule(report):
    searches = [search_row(99, user, None, None) for user in (None, "staff", "u")]
    searches += [(None, "u", None, None, None, hours_ago(1))]
    searches += [
        search_row(24, "u", None, text)
        for text in (" ", "the hat", "red hat", "tan hat")
    ]
    reasons = report(
        profile.search_drop_reasons, searches, excluded_user_ids=[("staff",)]
    )
    assert dict(sorted_rows(reasons.select("outcome", "share"))) == {
        **dict.fromkeys(
            ["anonymous", "excluded", "no_time", "too_old", "blank_text"], 1 / 8
        ),
        "too_few_tokens": 1 / 8,
        "kept": 2 / 8,
    }


def test_duplicate_search_inflates_score(report):
    event_and_arrival_ages = [(5, 5), (5, 1), (6, 6)]
    searches = [
        search_row(age, "u", "i", "red coat", arrived=arrived)
        for age, arrived in event_and_arrival_ages
    ]
    impact = report(
        distortions.repeated_row_impact,
        searches,
        saved=[conversion_row(4, "u", "i")] * 2,
    )
    assert sorted_rows(impact) == [("red coat", 9.0, 6.0, 1.5)]


def test_detects_identity_collisions_from_delimiters_and_across_logs(report):
    searches = [
        search_row(1, "a|b", None, "hat", "c"),
        search_row(1, "a", None, "hat", "b|c"),
    ]
    searches += [
        search_row(1, user, None, text) for user in "uv" for text in ("hat", " HAT")
    ]
    area_searches = [search_row(1, "v", None, "hat", "")]
    assert sorted_rows(
        report(
            distortions.identity_conflicts, searches, search_area_history=area_searches
        )
    ) == [
        ("a|b|c|hat", 2, 0, 2),
        ("v||hat", 2, 1, 1),
    ]


def test_burst_requires_five_users_and_three_times_baseline(report):
    baseline = [
        row
        for day in range(1, 8)
        for row in make_user_searches(2, "red coat hood", age=5 + 24 * day)
    ]
    today = (
        make_user_searches(6, "red coat")
        + make_user_searches(5, "coat hood")
        + make_user_searches(4, "tan bag")
    )
    bursts = report(momentum.ngram_bursts, baseline + today)
    assert sorted_rows(bursts) == [(date(2024, 1, 30), "red coat", 6, 2.0, 4.0)]


def test_emerging_ngrams_exclude_previously_searched_phrases(report):
    searches = (
        make_user_searches(3, "red coat")
        + make_user_searches(1, "red coat", age=72)
        + make_user_searches(2, "tan bag")
    )
    searches += make_user_searches(3, "wool hat") + make_user_searches(
        1, "wool hat", age=72 + SECOND
    )
    assert sorted_rows(report(momentum.emerging_ngrams, searches)) == [
        ("red coat", hours_ago(72), hours_ago(5), 3)
    ]


def test_decay_weights_halve_daily_and_are_capped_at_one(report):
    searches = [
        search_row(48, "a", "i", "red coat"),
        search_row(-2, "b", "i", "red coat"),
    ]
    conversions = {
        "saved": [conversion_row(1, "a", "i")],
        "click_out": [conversion_row(-3, "b", "i")],
    }
    decayed = report(momentum.decayed_trends, searches, **conversions)
    assert sorted_rows(decayed) == [("red coat", 3 / 4 + 1, 2, 3.5)]


def test_unmet_demand_includes_ten_percent_conversion_rate(report):
    searches = make_user_searches(10, "red coat", item="i") + make_user_searches(
        19, "tan bag", item="j"
    )
    searches += make_user_searches(9, "old hat")
    saves = [
        conversion_row(1, *pair) for pair in (("u0", "i"), ("u0", "j"), ("u1", "j"))
    ]
    unmet = report(audiences.unmet_demand, searches, saved=saves)
    assert sorted_rows(unmet) == [("red coat", 10, 1, 9, 0.1)]


def test_retention_counts_users_returning_within_seven_days(report):
    searches = make_user_searches(10, "red coat", age=24 * 9) + [
        search_row(24 * 7, "recent", None, "red coat")
    ]
    searches += [
        search_row(24 * 2, "u0", None, "red coat"),
        search_row(24, "u1", None, "red coat"),
    ]
    assert sorted_rows(report(audiences.trend_retention, searches)) == [
        ("red coat", 10, 1, 0.1)
    ]


def test_multi_user_trend_is_more_stable_than_single_user_trend(report):
    searches = make_user_searches(40, "red coat", item="i") + make_user_searches(
        1, "tan bag", item="i"
    )
    saves = [conversion_row(1, f"u{n}", "i") for n in range(40)]
    assert sorted_rows(
        report(composition.trend_rank_stability, searches, saved=saves)
    ) == [
        ("red coat", 1.0, 1),
        ("tan bag", pytest.approx(0.5, abs=0.2), 2),
    ]


def test_drift_skips_failed_runs(report):
    runs = [
        (n, hours_ago(-n), None, None, None, None, status)
        for n, status in enumerate((10, 20, 10))
    ]
    ngrams_by_run = enumerate(("abc", "z", "bcd"))
    stored_trends = [
        (run_id, ngram, 1, 1, 1, 1, 1.0, 0.0)
        for run_id, ngrams in ngrams_by_run
        for ngram in ngrams
    ]
    drift = report(stored_run_drift, trend_runs=runs, stored_trends=stored_trends)
    assert sorted_rows(drift.drop("table_name")) == [(2, 0, 1, 2, 1, 0.5)]


def test_last_touch_lookback_includes_48_hour_boundary(report):
    searches = [search_row(49, "a", "i", text) for text in ("hat", "cap")]
    searches += [
        search_row(49 + SECOND, "b", "i", "hat"),
        search_row(1 - SECOND, "b", "i", "hat"),
    ]
    saves = [conversion_row(1, user, "i") for user in "aab"]
    assert sorted_rows(
        report(credit.last_touch_attribution, searches, saved=saves)
    ) == [
        ("saved", "a", "i", hours_ago(1), "a||cap", hours_ago(49)),
        ("saved", "b", "i", hours_ago(1), None, None),
    ]


def test_conversion_is_hidden_only_by_strictly_earlier_conversion(report):
    saves = [conversion_row(age, "u0", "i") for age in (6, 5)]
    saves += [conversion_row(age, "u1", "i") for age in (5, 4)]
    hidden = report(
        credit.hidden_conversions, make_user_searches(2, "hat", item="i"), saved=saves
    )
    assert sorted_rows(hidden) == [
        ("saved", "u0", "i", hours_ago(5), hours_ago(6), hours_ago(5))
    ]


def test_save_credit_is_split_across_attributed_searches(report):
    searches = [
        search_row(5, "u", "i", text)
        for text in ("red coat", "red coat", "tan bag", "hat")
    ]
    shared_credit = report(
        credit.shared_credit_ngrams, searches, saved=[conversion_row(1, "u", "i")]
    )
    assert sorted_rows(shared_credit) == [
        ("red coat", 0.0, 0.5, 1.5),
        ("tan bag", 0.0, 0.25, 0.75),
    ]


SEARCHES_WITH_GAPS = [
    search_row(5, "u", None, "coat"),
    search_row(4.5, "u", None, "red coat"),
    search_row(4 - SECOND, "u", None, "hat"),
]


def test_gap_of_exactly_30_minutes_continues_session(report):
    assert sorted_rows(report(sessions.search_sessions, SEARCHES_WITH_GAPS)) == [
        ("u", hours_ago(5), hours_ago(4.5), 2, 0, 2, "coat"),
        ("u", hours_ago(4 - SECOND), hours_ago(4 - SECOND), 1, 0, 1, "hat"),
    ]


def test_gap_of_exactly_30_minutes_counts_as_reformulation(report):
    reformulations = report(sessions.query_reformulations, SEARCHES_WITH_GAPS)
    assert sorted_rows(reformulations) == [("coat", "red coat", "narrowed", 1, 1)]


def test_lift_totals_include_rare_bigrams(report):
    searches = (
        make_user_searches(5, "red coat")
        + make_user_searches(3, "red hat")
        + make_user_searches(4, "tan bag")
    )
    assert sorted_rows(report(phrases.phrase_collocations, searches)) == [
        ("red coat", 5, 1.5, 5 / 8)
    ]


def test_fragment_requires_80_percent_extension_rate(report):
    searches = (
        make_user_searches(4, "polka dot")
        + make_user_searches(1, "polka")
        + make_user_searches(7, "red coat")
        + make_user_searches(2, "red")
    )
    assert sorted_rows(report(phrases.fragment_phrases, searches)) == [
        ("coat", 7, "red coat", 7),
        ("polka", 5, "polka dot", 4),
    ]


def test_spelling_variants_cover_all_edit_types_at_token_boundaries(report):
    # Synthetic misspellings.
    typos = "carf scar xscarf scarfs xcarf scarv csarf scafr".split()
    searches = (
        make_user_searches(10, "scarf")
        + make_user_searches(1, " ".join([*typos, "sarfc", "sca"]))
        + make_user_searches(2, "skarf")
    )
    variants = report(tokens.spelling_variants, searches)
    assert sorted_rows(variants) == [(typo, 1, "scarf", 10) for typo in sorted(typos)]


def test_spelling_variants_handle_very_long_tokens(report):
    word = "abcde" * 4_000
    searches = make_user_searches(10, word) + make_user_searches(
        1, word[:9_999] + word[10_000:]
    )
    variants = report(tokens.spelling_variants, searches)
    assert sorted_rows(
        variants.select(F.length("token"), F.col("correction") == word)
    ) == [(19_999, True)]


def test_misspelt_search_counts_towards_corrected_phrase(report):
    searches = make_user_searches(10, "wool scarf", item="i") + [
        search_row(5, "typist", "i", "wool scraf")
    ]
    clicks = [conversion_row(1, user, "i") for user in ("u0", "typist")]
    corrected = report(tokens.spelling_corrected_trends, searches, click_out=clicks)
    assert sorted_rows(corrected) == [(1, "wool scarf", 11, 2, 0, 2, 4.0, 1.0)]


def test_completions_require_two_converting_users_and_match_by_prefix(report):
    searches = make_user_searches(2, "red hat", item="i") + make_user_searches(
        1, "rare", item="i"
    )
    searches += make_user_searches(3, "rug", item="i")
    clicks = [conversion_row(1, f"u{n}", "i") for n in range(3)]
    completions = sorted_rows(report(search_completions, searches, click_out=clicks))
    assert [row[1:] for row in completions if row[0] == "r"] == [
        (1, "rug", 9.0),
        (2, "red", 4.0),
        (3, "red hat", 4.0),
    ]
    assert [row[2] for row in completions if row[0] in ("h", "red ")] == [
        "hat",
        "red hat",
    ]
