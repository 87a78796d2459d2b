from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import sorted_rows
from trendloom.sources import files
from trendloom.sources.outbox import Outbox
from trendloom.sources.tables import KeyedTable, StoredTable

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def table(spark, warehouse):
    return StoredTable(spark, warehouse, "id bigint")


def test_unwritten_table_is_empty(table):
    assert table.last_version() is None
    assert table.read().dtypes == [("id", "bigint")]
    assert sorted_rows(table.read()) == []


def test_replace_does_not_affect_existing_readers(spark, table):
    table.replace(spark.range(2))
    old_df, (old_folder,) = table.read(), table.folders()
    table.replace(spark.range(5, 6))
    assert (sorted_rows(old_df), sorted_rows(table.read())) == ([(0,), (1,)], [(5,)])
    assert table.superseded_folders() == [f"{table.data_path}/{old_folder}"]


def test_failed_or_rejected_write_leaves_table_unchanged(spark, table):
    def reject_write(written_df):
        raise ValueError(f"refused {written_df.count()} rows")

    table.replace(spark.range(1))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(9).where(F.assert_true(F.col("id") < 8, "lost").isNull())
        )
    with pytest.raises(ValueError, match="refused 4 rows"):
        table.replace(spark.range(4), check=reject_write)
    assert sorted_rows(table.read()) == [(0,)]


def test_versioned_append_is_idempotent(spark, table):
    for version in (0, 0, 4, 4, 2):
        table.append(spark.range(version, version + 1), version)
    assert sorted_rows(table.read()) == [(0,), (4,)]
    assert sorted_rows(table.read(before=4)) == [(0,)]
    assert sorted_rows(table.written_in(4)) == [(4,)]


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, warehouse
):
    schema = "day date, id bigint"
    table = StoredTable(spark, warehouse, schema, partition_by=["day"])
    table.replace(spark.createDataFrame([(MONDAY, 1), (TUESDAY, 2), (None, 3)], schema))
    table.replace_partitions(
        spark.createDataFrame([(TUESDAY, 9)], schema), [(TUESDAY,), (None,)]
    )
    assert sorted_rows(table.read()) == [(MONDAY, 1), (TUESDAY, 9)]
    assert sorted_rows(table.read_partitions([(MONDAY,)])) == [(MONDAY, 1)]


@pytest.mark.parametrize("max_loads", [2, 24])
def test_upserts_and_deletes_with_and_without_compaction(spark, warehouse, max_loads):
    schema = "key string, value int"
    table = KeyedTable(spark, warehouse, schema, ["key"], max_loads)
    batches = [
        [("a", 1), ("b", 1), ("c", 1)],
        [("a", 2), ("b", 0)],
        [("c", 0)],
        [("b", 4)],
    ]
    for version in (0, 1, 2, 3, 1):
        batch = spark.createDataFrame(batches[version], schema)
        table.upsert(batch, version, delete_if=F.col("value") == 0)

    assert sorted_rows(table.read()) == [("a", 2), ("b", 4)]
    assert sorted_rows(table.read(before=3)) == [("a", 2)]
    assert sorted_rows(table.lookup(spark.sql("SELECT 'c' AS key"), before=2)) == [
        ("c", 1)
    ]
    assert max(table.changes.loads_per_partition().values()) <= max_loads


def test_batch_reads_and_compacts_only_affected_partitions(spark, warehouse):
    def upsert(version, *keys):
        table.upsert(
            spark.range(1).select(F.explode(F.lit(list(keys))).alias("key")), version
        )

    table = KeyedTable(
        spark, warehouse, "key string", ["key"], 2, F.substring("key", 1, 1)
    )
    upsert(0, "a1", "b1")
    (unaffected_folder,) = (
        folder for folder in table.changes.folders() if folder.endswith("part=b")
    )
    upsert(1, "a2")
    upsert(2, "a3")

    assert table.changes.loads_per_partition() == {("a",): 1, ("b",): 1}
    assert unaffected_folder in table.changes.folders()
    assert sorted_rows(table.written_in(2)) == [("a3",)]
    matched_df = table.lookup(spark.sql("SELECT 'a1' AS key"))
    assert sorted_rows(matched_df) == [("a1",)] and all(
        "part=a" in file for file in matched_df.inputFiles()
    )


def test_cleanup_deletes_only_superseded_folders_from_the_same_run(spark, table):
    table.replace(spark.range(1))
    next_run_table = StoredTable(spark, table.path, "id bigint")
    next_run_table.replace(spark.range(2))
    previous_run_folders = next_run_table.superseded_folders()
    next_run_table.replace(spark.range(3))
    next_run_table.erase_own_superseded()
    assert next_run_table.superseded_folders() == previous_run_folders != []
    assert next_run_table.read().count() == 3


def test_concurrent_writer_that_commits_last_fails(spark, table):
    with pytest.raises(FileExistsError):
        table.replace(spark.range(3), check=lambda _: table.append(spark.range(1)))
    assert sorted_rows(table.read()) == [(0,)]


def test_list_names_handles_commas_and_spaces(spark, tmp_path):
    folder = f"{tmp_path}/a, b"
    for name in ("x,y", "z z", "_hidden"):
        files.create_file_atomically(spark, folder, name, "")
    assert files.list_names(spark, folder) == ["x,y", "z z"]


def test_outbox_keeps_first_message_per_key(spark, warehouse):
    outbox = Outbox(spark, warehouse, "channel", "run_id bigint")
    outbox.post(spark.createDataFrame([(1, 0, "one")], outbox.table.schema))
    outbox.post(
        spark.createDataFrame([(1, 0, "again"), (2, 0, "two")], outbox.table.schema)
    )
    assert sorted_rows(outbox.read()) == [(1, 0, "one"), (2, 0, "two")]
