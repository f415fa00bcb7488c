"""Tests for batch job output, idempotency and recovery after interruption."""

from pathlib import Path

import pytest

from tests.builders import day, make_dataframe, moment, record, make_sale, series
from tests.comparing import assert_same_rows, collect_rows
from tillcast.plans import corrections, serving


def sales(spark, rows):
    return make_dataframe(spark, "retail_sales", rows)


def list_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*"))


def test_merge_corrections_is_order_independent_and_idempotent(spark, tmp_path):
    def make_correction(
        correction_id: int, kind: str, offset: int, units: float | None = None
    ) -> dict:
        return make_sale(
            offset,
            units,
            correction_id=correction_id,
            issued_at=moment(correction_id),
            change_kind=kind,
        )

    older = [
        make_correction(1, "put", 0, 10),
        make_correction(2, "void", 1),
        make_correction(3, "put", 7, 30),
    ]
    newer = [
        make_correction(4, "void", 0),
        make_correction(5, "put", 1, 50),
        make_correction(6, "put", 2, -1),
    ]
    table = corrections.corrected_sales_table(spark, str(tmp_path))
    for batches in ([older, newer], [newer, older, newer]):
        corrections.load_sales(sales(spark, series("tea", [1, 2, 3])), table)
        for batch in batches:
            corrections.merge_corrections(
                make_dataframe(spark, "sales_corrections", batch), table
            )
        merged = (
            corrections.read_corrected_sales(table)
            .select("units_sold", "origin")
            .collect()
        )
        assert sorted(map(tuple, merged)) == [
            (3, "kept"),
            (30, "inserted"),
            (50, "replaced"),
        ]


def test_publish_runs_is_order_independent_idempotent_and_atomic(
    spark, tmp_path, stop_before_publishing
):
    older_df, newer_df = (
        make_dataframe(spark, "issued_forecasts", [record("tea", n, run=n)])
        for n in (1, 8)
    )
    table = serving.serving_table(spark, str(tmp_path / "backwards"))
    serving.publish_runs(newer_df, table)
    snapshot = collect_rows(table.read())
    with stop_before_publishing("run-"):
        serving.publish_runs(older_df, table)
    assert_same_rows(table.read(), snapshot)

    serving.publish_runs(older_df, table)
    serving.publish_runs(newer_df, table)
    in_order_table = serving.serving_table(spark, str(tmp_path / "forwards"))
    serving.publish_runs(older_df.union(newer_df), in_order_table)
    assert_same_rows(table.read(), in_order_table.read())
    assert {row[-2:] for row in table.read().filter("units = 8").collect()} == {
        (1, 2),
        (8, 1),
    }
