"""Test that new output versions supersede old ones without deleting existing files."""

from pathlib import Path

import pytest

from marketgrain.sources.keyed_table import KeyedTable
from marketgrain.sources.table_sets import (
    TableSet,
    current_paths,
    export_path,
    new_export,
    superseded_paths,
)


def export(spark, folder, num_rows, table_names=("one", "two"), stop=False):
    with new_export(spark, str(folder), table_names) as version_dir:
        for name in table_names:
            spark.range(num_rows, numPartitions=1).write.parquet(
                f"{version_dir}/{name}"
            )
            if stop:
                raise RuntimeError("stopped")


def read(spark, folder, name):
    return spark.read.parquet(export_path(spark, str(folder), name))


def superseded(spark, folder):
    return [
        str(Path(path).relative_to(folder))
        for path in superseded_paths(spark, str(folder))
    ]


def test_new_exports_preserve_existing_files_and_readers(spark, tmp_path):
    for folder in ("one", "v000001/one"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "notes.txt").write_text("a user's own file")
    export(spark, tmp_path, 1)
    first_export_df = read(spark, tmp_path, "one")
    paths_before = set(tmp_path.rglob("*"))
    for num_rows in (2, 3):
        export(spark, tmp_path, num_rows)
    assert paths_before <= set(tmp_path.rglob("*"))
    assert (first_export_df.count(), read(spark, tmp_path, "one").count()) == (1, 3)


def test_failed_export_is_invisible_and_superseded_only_after_next_commit(
    spark, tmp_path
):
    export(spark, tmp_path, 1)
    with pytest.raises(RuntimeError, match="stopped"):
        export(spark, tmp_path, 2, stop=True)
    assert (
        read(spark, tmp_path, "one").count() == 1 and superseded(spark, tmp_path) == []
    )
    export(spark, tmp_path, 3, ["one"])
    assert [read(spark, tmp_path, name).count() for name in ("one", "two")] == [3, 1]
    assert superseded(spark, tmp_path) == ["v000001/one", "v000002/one"]


def test_export_does_not_supersede_table_with_same_name(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    spark.range(5).write.parquet(f"{tables.next_folder}/one")
    tables.commit(["one"])
    export(spark, tmp_path, 1, ["one"])
    assert spark.read.parquet(TableSet(spark, str(tmp_path)).path("one")).count() == 5
    assert (
        len(current_paths(spark, str(tmp_path))) == 2
        and superseded(spark, tmp_path) == []
    )


def test_retried_batch_is_compacted_and_leaves_partial_write_in_place(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), {"id": "bigint"}, "id", max_pending=0)
    table.upsert(spark.range(2), 0)
    partial_file = tmp_path / "0000000001-changes" / "part-0.parquet"
    partial_file.parent.mkdir()
    # Simulate an interrupted write with a truncated Parquet file.
    partial_file.write_text("PAR1")
    table.upsert(spark.range(1, 4), 1)
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3]
    assert all("1-snapshot" in path for path in table.read().inputFiles())
    assert partial_file.exists() and table.next_batch() == 2
