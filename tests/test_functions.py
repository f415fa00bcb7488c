from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.builders import make_dataframe
from tillcast.functions.parsing import parse_date, parse_number
from tillcast.functions.rounding import exact_mean2, exact_sum2, round2


def applied(spark, column_fn, data_type: str, values) -> dict:
    df = make_dataframe(
        spark, f"value {data_type}", [{"value": value} for value in values]
    )
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_parse_number(spark):
    expected = {
        "7": 7,
        " -1.50\t": -1.5,
        ".5": 0.5,
        "5.": 5,
        "+2e0": 2,
        "1E-2\n": 0.01,
        "007": 7,
    }
    invalid = [
        "",
        ".",
        "1d",
        "1f",
        "NaN",
        "Infinity",
        "1e999",
        "1,200",
        "0x1p3",
        "१२",
        "1 2",
        "\xa01",
    ]
    expected |= dict.fromkeys([*invalid, "9" * 50_000 + "x", None])
    assert applied(spark, parse_number, "string", expected) == expected


def test_parse_date(spark):
    valid = [
        "2026-01-05",
        " 2026-01-05T23:59:59\t",
        "2026-01-05 00:00:00",
        "2026/1/5",
        "01/5/2026",
    ]
    out_of_range = [
        "2025-02-29",
        "13/1/2026",
        "2026-01-05 24:00:00",
        "0000-01-01",
        "2026/0/1",
    ]
    unsupported = [
        "2026-1-5",
        "2026",
        "2026-01-05x",
        "2026-01-05 10:00",
        "1/5/26",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, date(2026, 1, 5)) | dict.fromkeys(
        out_of_range + unsupported
    )
    assert applied(spark, parse_date, "string", expected) == expected


def test_custom_date_format_takes_precedence(spark):
    parsed = applied(
        spark, lambda text: parse_date(text, ["d/M/yyyy"]), "string", ["1/5/2026", "x"]
    )
    assert parsed == {"1/5/2026": date(2026, 5, 1), "x": None}


def test_round2_rounds_half_to_even(spark):
    assert applied(spark, round2, "double", [0.125, 0.375, 2.675]) == {
        0.125: 0.12,
        0.375: 0.38,
        2.675: 2.68,
    }


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([1.0, 1.01], 1.0),
        ([1.01, 1.02], 1.02),
        ([0.545] * 3, 0.54),
        ([1, 1, 0], 0.67),
        ([4e15, 0], 2e15),
        ([2e14, *[0.01] * 99], 2e12 + 0.01),
        ([1e40, 3e40], 2e40),
        ([], None),
    ],
)
def test_exact_mean_avoids_floating_point_error(spark, values, mean):
    df = make_dataframe(spark, "value double", [{"value": value} for value in values])
    assert df.agg(exact_mean2(col("value"))).first()[0] == mean


def test_exact_sum_preserves_precision_with_large_values(spark):
    df = make_dataframe(
        spark, "value double", [{"value": value} for value in (1e20, 0.01, -1e20, None)]
    )
    assert df.agg(exact_sum2(col("value"))).first()[0] == 0.01
