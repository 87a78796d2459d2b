import pytest

from trendloom import cli


@pytest.fixture
def command(spark, example_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(command_line):
        exit_code = cli.main([*command_line.split(), "--sources", example_dir])
        return exit_code, capsys.readouterr().out

    return run_cli


def test_run_applies_settings_and_prints_digest(command, warehouse):
    options = "--ngrams-n 1 --top-k-display 1 --title Words --stop-words jacket red"
    assert command(
        f"run --warehouse {warehouse} --as-of 2024-01-31T01:00+01:00 {options}"
    ) == (
        0,
        "💅🏻 *Top 1 Words over the last 24 hours*\n\n"
        "1. *leather*\n    • Engagement: *100.00%*\n    • 🔎 3 | 🔗 3 | 🩶 3 | 👥 2\n\n\n",
    )


def test_view_reflects_latest_run(spark, command, warehouse):
    for as_of, num_rows in (("2024-01-31", 7), ("2024-02-01", 1)):
        command(f"run --warehouse {warehouse} --as-of {as_of} --database default")
        assert spark.table("default.trends_2grams_24h_top100").count() == num_rows


def test_invalid_settings_are_rejected_before_reading_data(
    command, warehouse, monkeypatch
):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit, match="2"):
        command(f"run --warehouse {warehouse} --top-k 0")


def test_backfill_and_catch_up(command, warehouse):
    options = f"--warehouse {warehouse} --first-date 2024-01-30 --last-date 2024-01-31"
    assert command(f"backfill {options}") == (0, "stored 8 rows\n")
    assert command(f"catch-up {options}") == (0, "the outbox holds 2 digests\n")


def test_purge_and_archive_print_folders_pending_expiry(command, warehouse):
    assert command(f"purge --warehouse {warehouse}") == (0, "")
    exit_code, output = command(
        f"archive --warehouse {warehouse} --as-of 2024-01-31 --keep-days 2"
    )
    assert exit_code == 0 and output.endswith(
        "/source=click_out/event_date=2024-01-28\n"
    )


def test_freshness_fails_only_on_error(command):
    exit_code, report = command("freshness --as-of 2024-01-31T12:00")
    assert exit_code == 0 and "saved: warn (16.0 hours old)" in report
    exit_code, report = command("freshness --as-of 2024-01-31T12:00 --error-hours 17")
    assert exit_code == 1 and "search_area_history: error" in report
