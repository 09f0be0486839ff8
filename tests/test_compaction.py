"""A table that grows by small writes: merging changes files, never rows, whenever readers come."""
import pytest

from shopfloor.plans import compaction
from shopfloor.sources import tables
from shopfloor.sources.appended import AppendedTable
from tests.conftest import data_dir
from tests.oracle import duck_rows, rows_of


def numbers(df):
    return sorted(r.n for r in df.collect())


def test_readers_and_writers_during_a_merge(spark, scratch, monkeypatch):
    table = AppendedTable(spark, scratch, "n bigint")
    assert numbers(table.read()) == [] and table.compact() == (0, 0)
    for start in (0, 10, 20):
        table.append(spark.range(start, start + 10).withColumnRenamed("id", "n").coalesce(1))
    early, publish = table.read(), table.publish

    def publish_late(part):  # another extract arrives while the merge is at work
        monkeypatch.setattr(table, "publish", publish)
        table.append(spark.range(30, 40).withColumnRenamed("id", "n").coalesce(1))
        assert numbers(table.read()) == list(range(40))
        publish(part)

    monkeypatch.setattr(table, "publish", publish_late)
    assert table.compact() == (3, 1)
    assert numbers(early) == list(range(30)) and numbers(table.read()) == list(range(40))
    files = table.files()
    assert table.compact() == (1, 1) and table.files() == files
    assert table.clean_up(unread_for=3600) == 0 and numbers(early) == list(range(30))
    assert table.clean_up() == 5 and table.left_over() == [] and numbers(table.read()) == list(range(40))


def test_a_merge_cut_short_changes_nothing(spark, scratch, monkeypatch):
    table = AppendedTable(spark, scratch, "n bigint")
    for value in (1, 1, 2):
        table.append(spark.createDataFrame([(value,)], "n bigint").coalesce(1))
    files = table.files()

    def fail(part):
        raise OSError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(table, "publish", fail)
        with pytest.raises(OSError):
            table.compact()
    other = AppendedTable(spark, scratch, "n bigint")
    assert other.files() == files and len(other.left_over()) == 1
    assert other.compact() == (3, 1) and numbers(other.read()) == [1, 1, 2]
    # The other object's writes are not its own to remove.
    assert other.clean_up() == 0 and len(other.left_over()) == 4
    table.clean_up()
    assert len(other.left_over()) == 3


def test_large_files_stay_as_they_are(spark, scratch):
    table = AppendedTable(spark, scratch, "n bigint", small=20_000)
    for start in range(0, 40_000, 10_000):
        table.append(spark.range(start, start + 10_000).withColumnRenamed("id", "n").coalesce(1))
    table.append(spark.range(3).withColumnRenamed("id", "n").coalesce(1))
    table.append(spark.range(3).withColumnRenamed("id", "n").coalesce(1))
    large = {path for path, size in table.files().items() if size >= 20_000}
    assert len(large) == 4 and table.compact() == (6, 5) and large < table.files().keys()


def test_extracts_end_in_one_file(spark, scratch):
    root = data_dir("sf0.001")
    table = compaction.append_extracts(tables.read(spark, root, tables.RAW_LINES), scratch, merge_every=100)
    assert rows_of(table.read()) == duck_rows(root, compaction.STAGING_COMPACTION_SQL)[1]
    assert len(table.files()) == 1
