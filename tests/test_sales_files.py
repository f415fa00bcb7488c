"""Tests for single-retailer CSV ingestion and the intermediate CSV files between stages."""

import csv
import random
from pathlib import Path

import pytest

from tests.builders import START_DATE, make_dataframe, make_sale, make_sales_csv, series
from tests.comparing import assert_same_rows, collect_rows
from tillcast.operators.intake import RejectedSales, ingest
from tillcast.sources.sales_files import read_sales, read_sales_csv, write_sales

ONE_MONTH_CSV = make_sales_csv({"007": [2.5] * 30})


def ingest_csv_text(spark, tmp_path, text: str):
    (tmp_path / "export.csv").write_text(text)
    return ingest(read_sales_csv(spark, str(tmp_path / "export.csv")))


def test_missing_optional_columns_use_defaults(spark, tmp_path):
    sales_df, profile_df = ingest_csv_text(
        spark, tmp_path, ONE_MONTH_CSV.replace("date,sku_id", " Date ,SKU_ID")
    )
    assert collect_rows(sales_df.orderBy("line_id").drop("line_id"))[0] == {
        "sale_date": START_DATE,
        "store_id": "STR-UPLOAD-01",
        "sku_id": "007",
        "sku_name": "007",
        "category": "General",
        "unit_price": 100.0,
        "units_sold": 2.5,
        "revenue": 250.0,
        "promo_flag": 0,
    }
    assert profile_df.first()[:3] == (30, 1, START_DATE)


def test_invalid_optional_numbers_fall_back_to_defaults(spark, tmp_path):
    text = make_sales_csv(
        {"007": ["2.5,x,1.9,,a.b"] * 30},
        "date,sku_id,units_sold,unit_price,promo_flag,revenue,no.te",
    )
    row = ingest_csv_text(spark, tmp_path, text).sales.first()
    assert (row.unit_price, row.promo_flag, row.revenue) == (100.0, 1, 250.0)


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("", "unreadable"),
        (ONE_MONTH_CSV + "2025-03-01,007,1,200\n", "unreadable"),
        (ONE_MONTH_CSV + '2025-03-01,"007,1\n' + ONE_MONTH_CSV, "unreadable"),
        ("date,sku_id,units_sold\n", "empty"),
        (
            ONE_MONTH_CSV.replace("date,sku_id", "day,sku"),
            "missing_columns: date, sku_id",
        ),
        (ONE_MONTH_CSV + "2025-02-30,007,abc\n", "bad_dates: 1 of 31 rows"),
        (ONE_MONTH_CSV + "2025-02-03,007,abc\n", "bad_units"),
        (
            make_sales_csv({sku: [1] * 29 for sku in "fedcba"}),
            "short_history: a, b, c, d, e$",
        ),
    ],
)
def test_invalid_export_raises_first_validation_error(spark, tmp_path, text, message):
    with pytest.raises(RejectedSales, match=message):
        ingest_csv_text(spark, tmp_path, text)


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    # Build synthetic names from characters that CSV writers often mishandle.
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "🌶",
        "null",
    ]
    rng = random.Random(11)
    names = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=n % 5 + 2)) for n in range(3000)),
    ]
    rows = [
        make_sale(
            sku_name=name,
            category=name,
            unit_price=rng.random() * 10 ** rng.randint(-300, 300),
        )
        for name in names
    ]
    sales_df = make_dataframe(spark, "retail_sales", rows).drop("received_at")
    write_sales(sales_df, str(tmp_path))
    assert_same_rows(read_sales(spark, str(tmp_path)), sales_df.replace("", None))
    prices = {row.unit_price for row in read_sales(spark, str(tmp_path)).collect()}
    assert prices == {row["unit_price"] for row in rows}


def test_write_sales_overwrites_with_sorted_standard_csv(spark, tmp_path):
    write_sales(
        make_dataframe(spark, "retail_sales", series("old", [1])), str(tmp_path)
    )
    rows = series("b", [1, 2], sku_name='a "b"') + series("a", [3, 4])
    output_dir = write_sales(
        make_dataframe(spark, "retail_sales", reversed(rows)).coalesce(1), str(tmp_path)
    )
    (csv_path,) = Path(output_dir).glob("*.csv")
    records = list(csv.DictReader(csv_path.read_text().splitlines()))
    assert [record["units_sold"] for record in records] == ["3.0", "4.0", "1.0", "2.0"]
    assert (records[-1]["sale_date"], records[-1]["sku_name"]) == (
        "2025-03-02",
        'a "b"',
    )
    assert read_sales(spark, str(tmp_path)).count() == 4


def test_read_sales_rejects_mismatched_header(spark, tmp_path):
    output_dir = Path(
        write_sales(
            make_dataframe(spark, "retail_sales", [make_sale()]).coalesce(1),
            str(tmp_path),
        )
    )
    text = next(output_dir.glob("*.csv")).read_text()
    (output_dir / "stray.csv").write_text(
        text.replace("store_id,sku_id", "sku_id,store_id")
    )
    with pytest.raises(Exception, match="stray.csv"):
        read_sales(spark, str(tmp_path)).collect()
