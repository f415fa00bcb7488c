from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tests.builders import make_dataframe
from tillcast import frames
from tillcast.session import run_concurrently
from tillcast.sources.files import write_table
from tillcast.sources.scratch import materialize, scratch_folder, scratch_scope
from tillcast.sources.versions import KeyedTable, VersionStore

SCHEMA = "store_id string, units int"


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_dataframe(
        spark, SCHEMA, [dict(store_id=s, units=u) for s, u in rows]
    )


def content(table: KeyedTable) -> list:
    return sorted(map(tuple, table.read().collect()), key=lambda row: row[1])


def test_uncommitted_version_never_becomes_current(spark, tmp_path, pairs):
    versions = VersionStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.current_folder()
    with versions.publishing() as committed_dir:
        write_table(pairs(("a", 1)), committed_dir)
    with pytest.raises(InterruptedError), versions.publishing() as aborted_dir:
        write_table(pairs(("a", 2)), aborted_dir)
        raise InterruptedError
    assert versions.current_folder() == committed_dir
    with versions.publishing() as retry_dir:
        assert retry_dir not in (committed_dir, aborted_dir)
    assert Path(committed_dir).exists()


@pytest.mark.parametrize("broadcast_limit", [frames.MAX_BROADCAST_BYTES, 0])
def test_upsert_replaces_by_key_and_is_idempotent(
    spark, tmp_path, pairs, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_limit)
    monkeypatch.setattr("tillcast.sources.versions.MIN_CHANGES_TO_COMPACT", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["store_id"])
    assert content(table) == []
    table.upsert(pairs(("a", 1), (None, 2), ("", 3)), "batch-1")
    table.upsert(pairs((None, 4)), "batch-2")
    table.upsert(pairs(("a", 5), ("b", 6)), "batch-11")
    assert content(table) == [("", 3), (None, 4), ("a", 5), ("b", 6)]

    table.upsert(pairs(("b", 7)), "batch-12")
    assert [version.label for version in table.versions.live()] == ["whole", "batch-12"]
    table.upsert(pairs(("a", 99)), "batch-1")
    assert content(table) == [("", 3), (None, 4), ("a", 5), ("b", 7)]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_replace_groups_can_shrink_or_delete_groups(
    spark, tmp_path, pairs, file_format
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["store_id"], file_format)
    table.replace(pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.replace_groups(pairs(("a", None), ("b", None)), pairs(("a", 5)))
    assert content(table) == [("c", 4), ("a", 5)]


def test_small_upserts_are_compacted_without_rewriting_base_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["store_id"])
    table.replace(
        spark.range(200_000).selectExpr("string(id) AS store_id", "0 AS units")
    )
    for batch_id in range(1, 101):
        update_df = spark.sql(
            f"SELECT '{batch_id % 7}' AS store_id, {batch_id} AS units"
        )
        table.upsert(update_df, f"b-{batch_id}")
        live_versions = table.versions.live()
        assert len(live_versions) <= 9 and live_versions[0].number == 1
    assert table.has_applied("b-3") and table.changes("b-3").first().units == 3
    updated_rows = table.read().filter("units > 0").collect()
    assert sorted(row.units for row in updated_rows) == list(range(94, 101))
    assert table.read().count() == 200_000


def test_scratch_folder_requires_shared_storage_on_cluster():
    mock_spark = Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": "hdfs:///scratch/"}
    )
    assert scratch_folder(mock_spark, "rows").startswith(
        "hdfs:///scratch/tillcast/rows-"
    )
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "rows")


def test_scratch_scope_cleans_up_only_its_own_tables(spark, pairs):
    outer_df = materialize(pairs(("a", 1)), "earlier")
    output_dir = scratch_folder(spark, "output")
    with scratch_scope():
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df, "inner"))
        write_table(inner_df, output_dir)
    assert not any(Path(urlparse(uri).path).exists() for uri in inner_df.inputFiles())
    assert spark.read.parquet(output_dir).collect() == outer_df.collect()
