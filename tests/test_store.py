from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from bonusgrid.schemas import BIGINT, TEXT, struct_of
from bonusgrid.sources.files import Journal
from bonusgrid.sources.store import StoredTable, UpsertTable
from bonusgrid.sources.tables import create_local_df
from bonusgrid.sources.workspace import get_shared_folder
from tests.comparison import collect_row_counts

SCHEMA = struct_of(key=TEXT, value=BIGINT)


def pairs(spark, *rows):
    return create_local_df(
        spark, ({"key": key, "value": value} for key, value in rows), SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "my table"), ["key"], SCHEMA)
    stored_table.replace(pairs(spark, ("a", 1), ("b", 2), ("c", 3)))
    return stored_table


def test_drafts_are_not_visible_until_published(spark, table):
    first_draft, second_draft = (table.draft(pairs(spark, (key, 9))) for key in "ab")
    assert collect_row_counts(table.read()) == Counter([("a", 1), ("b", 2), ("c", 3)])
    table.publish(second_draft, clear=[("c",)])
    assert collect_row_counts(table.read()) == Counter([("a", 1), ("b", 9)])
    table.publish(first_draft)
    assert collect_row_counts(table.read()) == Counter([("a", 9), ("b", 9)])


def test_replace_changes_only_written_and_cleared_partitions(spark, table):
    before = table.read()
    table.replace(pairs(spark, ("a", 7), ("a", 7)), clear=[("a",), ("b",)])
    assert collect_row_counts(table.read()) == Counter({("a", 7): 2, ("c", 3): 1})
    assert before.count() == 3
    assert set(table.read([("c",)]).inputFiles()) < set(before.inputFiles())


def test_partition_keys_support_arbitrary_strings(spark, table):
    rows = [
        (key, 1) for key in ("", "007", "ö /=%+*", "_x", "__HIVE_DEFAULT_PARTITION__")
    ]
    written_partitions = table.replace(pairs(spark, *rows))
    assert sorted(written_partitions) == sorted((key,) for key, _ in rows)
    assert collect_row_counts(table.read(written_partitions)) == Counter(rows)


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table, stopped_at):
    before = collect_row_counts(table.read())
    with pytest.raises(Exception, match="broken input"):
        table.replace(
            table.read().withColumn("value", raise_error("broken input").cast("long"))
        )
    with stopped_at(Journal, "append"):
        table.replace(pairs(spark, ("a", 9)), clear=[("b",)])
    assert collect_row_counts(table.read()) == before


def test_conflicting_journal_append_fails_without_overwriting(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    position, _ = journal.head()
    journal.append({"writer": 1}, position)
    with pytest.raises(FileExistsError):
        journal.append({"writer": 2}, position)
    assert journal.entries() == [{"writer": 1}]


def test_cleared_partition_masks_historical_rows(spark, table):
    table.replace(pairs(spark), clear=[("b",)])
    history = pairs(spark, ("a", 0), ("b", 0), ("d", 0))
    assert collect_row_counts(table.read_over(history)) == Counter(
        [("a", 1), ("c", 3), ("d", 0)]
    )


def test_version_is_superseded_once_all_its_partitions_are_replaced(spark, table):
    table.replace(pairs(spark, ("a", 4), ("b", 5)))
    assert table.superseded_versions() == []
    (old_file,) = table.read([("c",)]).inputFiles()
    table.replace(pairs(spark, ("c", 6)))
    (version,) = table.superseded_versions()
    assert version.rpartition("/")[2] in old_file


@pytest.mark.parametrize("fold_after", [2, 16])
def test_upsert_replaces_all_rows_per_key_and_is_idempotent(
    spark, tmp_path, fold_after
):
    table = UpsertTable(spark, str(tmp_path), ["key"], fold_after)
    table.upsert(0, pairs(spark, ("a", 1), ("a", 2), (None, 3), ("gone", 4)))
    table.upsert(1, pairs(spark, ("a", 5), ("a", 5)))
    table.upsert(
        2, pairs(spark, ("new", 6)), touched=pairs(spark, ("gone", 0), ("new", 0))
    )
    table.upsert(2, pairs(spark, ("new", 6)))
    table.upsert(3, pairs(spark, (None, 7)))
    assert collect_row_counts(table.read()) == Counter(
        {("a", 5): 2, ("new", 6): 1, (None, 7): 1}
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
