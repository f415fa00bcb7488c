"""Builders for small test datasets. All names, texts and numbers are synthetic."""

import itertools
import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.models.network import WEIGHT_COUNT, unpack_weights
from tillcast.sources.tables import SCHEMAS

START_DATE = date(2025, 3, 1)

_ids = itertools.count(1_000)


def day(offset: int) -> date:
    return START_DATE + timedelta(days=offset)


def moment(offset: float) -> datetime:
    return datetime(START_DATE.year, START_DATE.month, START_DATE.day) + timedelta(
        days=offset
    )


def make_sale(offset: int | None = 0, units: float | None = 1, **fields) -> dict:
    return {
        "line_id": next(_ids),
        "sale_date": None if offset is None else day(offset),
        "store_id": "north",
        "sku_id": "tea",
        "sku_name": "Tea",
        "category": "Beverages",
        "unit_price": 10.0,
        "units_sold": units,
        "revenue": 10.0,
        "promo_flag": 0,
        "received_at": moment((offset or 0) + 1),
    } | fields


def series(sku_id: str, units: Iterable[float], **fields) -> list[dict]:
    return [
        make_sale(offset, value, sku_id=sku_id, **fields)
        for offset, value in enumerate(units)
    ]


def weekly_pattern(days: int, level: float = 50, seed: int = 0) -> list[float]:
    rng = random.Random(seed)
    return [
        round(level * (1 + 0.5 * (n % 7 > 4) + rng.gauss(0, 0.05)), 3)
        for n in range(days)
    ]


def record(
    sku_id: str, units: Sequence[float] | float, run: int = 0, first: int = 0, **fields
):
    units = units if isinstance(units, Sequence) else [units] * 14
    return {
        "record_id": next(_ids),
        "run_date": day(run),
        "sku_id": sku_id,
        "sku_name": sku_id.title(),
        "category": "Dairy",
        "unit_price": 1.0,
        "points": [
            {"sale_date": day(run + first + n), "units": u} for n, u in enumerate(units)
        ],
        "holdout_errors": [1.0, -2.0] * 7,
    } | fields


def question(text: str | None, offset: float = 1, **fields) -> dict:
    return {
        "question_id": next(_ids),
        "asked_at": moment(offset),
        "question": text,
    } | fields


def make_upload(
    upload_id: int, text: str | None, retailer: int = 1, offset: float = 0, **fields
):
    return {
        "upload_id": upload_id,
        "retailer_id": retailer,
        "uploaded_at": moment(offset),
        "file_name": "sales.csv",
        "csv_text": text,
    } | fields


def make_sales_csv(
    units_by_sku: dict[str, Iterable], header: str = "date,sku_id,units_sold"
) -> str:
    lines = (
        f"{day(n)},{sku},{u}"
        for sku, units in units_by_sku.items()
        for n, u in enumerate(units)
    )
    return "\n".join([header, *lines, ""])


def make_till_line(
    date_text: str | None = "2025-03-01", units_text: str | None = "1", **fields
) -> dict:
    return {
        "till_line_id": next(_ids),
        "date_text": date_text,
        "store_id": "north",
        "sku_id": "tea",
        "units_text": units_text,
        "received_at": moment(1),
    } | fields


def random_weights(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(0, 0.25, WEIGHT_COUNT)


def make_weight_rows(model_name: str, weights: np.ndarray) -> list[dict]:
    return [
        {
            "model_name": model_name,
            "tensor_name": name,
            "dims": tensor.shape,
            "weights": tensor.ravel(),
        }
        for name, tensor in unpack_weights(weights).items()
    ]


def make_arrow_table(name_or_schema: str, rows: Iterable[dict]) -> pa.Table:
    schema = StructType.fromDDL(SCHEMAS.get(name_or_schema, name_or_schema))
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, name_or_schema: str, rows: Iterable[dict]
) -> DataFrame:
    schema = SCHEMAS.get(name_or_schema, name_or_schema)
    return spark.createDataFrame(make_arrow_table(name_or_schema, rows), schema)


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls, ties, duplicates, bad values, a hot SKU and a heavily repeated key."""
    rng = random.Random(7)
    stores = [None, "", "north", "North", "north ", "दक्षिण", "\U0001f3ea", "\uff21"]
    sku_names = [None, "", " Tea ", 'say "tea", \\ twice\n', "Green Tea", "TEA", "a"]
    categories = [None, "", "Dairy", "dairy", "Snacks"]
    skus = ["hot", "007", "7", "", "flat", "zero", "brief", "unsold"]

    def make_edge_case_sale(sku_id: str, store_count: int) -> dict:
        offset = rng.randrange(50)
        units = rng.choice([None, math.nan, math.inf, -1, 0, 0.125, 400, *range(1, 30)])
        return make_sale(
            rng.choice([None] + [offset] * 30),
            units,
            line_id=rng.randrange(-(10**12), 10**12),
            store_id=rng.choice(stores[:store_count]),
            sku_id=rng.choice([None] + [sku_id] * 30),
            sku_name=rng.choice(sku_names),
            category=rng.choice(categories),
            unit_price=rng.choice([None, 2.5, 2.5, 2.5, 3.0]),
            revenue=rng.choice([None, -4.25, 10.5, 99.99]),
            promo_flag=rng.choice([None, -1, 0, 0, 1, 2]),
            received_at=moment(offset + rng.choice([0, 1, 1, 2, 35]) + rng.random()),
        )

    sales = [make_edge_case_sale("hot", len(stores)) for _ in range(400)]
    sales += [
        make_edge_case_sale(sku_id, 1) for sku_id in ("007", "7", "") for _ in range(90)
    ]
    sales += (
        series("flat", [0.1] * 45)
        + series("zero", [0] * 28)
        + series("brief", range(20))
    )
    sales += rng.sample(sales, 40) + [make_sale(3, 5, sku_id="hot")] * 200
    sales += [make_sale(9, n % 3, sku_id="7", store_id=None) for n in range(200)]
    rng.shuffle(sales)

    corrections = [
        make_edge_case_sale(rng.choice(skus), 3)
        | {
            "correction_id": rng.randrange(10**9),
            "issued_at": moment(rng.randrange(3)),
            "change_kind": rng.choice(["put", "put", "void", "PUT", None]),
        }
        for _ in range(500)
    ]
    forecasts = [
        record(
            sku_id,
            rng.choice([0, 2.5, [rng.randrange(3000) / 100 for _ in range(14)]]),
            run=run_offset,
            first=rng.choice([0, -3, -20]),
            sku_name=rng.choice(sku_names),
            category=rng.choice(categories),
            unit_price=rng.choice([0.0, 0.5, 1234.5]),
            holdout_errors=[rng.randrange(-400, 400) / 64 for _ in range(14)],
        )
        for run_offset in (20, 27, 48)
        for sku_id in rng.sample(skus, 7)
    ]
    raw_dates = [
        "2025-03-01",
        " 3/2/2025",
        "2025/3/2",
        "2025-03-02T23:59:59",
        "2025-02-30",
        "",
        None,
    ]
    raw_numbers = [
        "1",
        "2.675",
        "+2e0",
        ".5",
        "\t7 ",
        "-1",
        "0",
        "1d",
        "NaN",
        "1,200",
        "1e999",
        None,
    ]
    till_lines = [
        make_till_line(
            rng.choice(raw_dates),
            rng.choice(raw_numbers),
            store_id=rng.choice(stores[:3]),
            sku_id=rng.choice([None, "", "tea"]),
            **{
                f"{field}_text": rng.choice(raw_numbers)
                for field in ("price", "revenue", "promo")
            },
            received_at=moment(rng.randrange(6)),
        )
        for _ in range(300)
    ]
    question_texts = [
        None,
        "hi",
        "   ",
        "x" * 800,
        "x" * 801,
        "LIVESTOCK",
        "dairy sales",
        "Snacks or dairy?",
    ]
    question_texts += ["bakery", "any error?", "green tea or tea", "steam", "snack"]
    questions = [
        question(rng.choice(question_texts), rng.uniform(15, 55)) for _ in range(150)
    ]
    lookups = [
        {"lookup_id": n, "requested_at": moment(rng.uniform(15, 55)), "sku_id": sku_id}
        for n, sku_id in enumerate([*skus, None, "HOT", "hot "] * 5 + ["hot"] * 40)
    ]
    return {
        "retail_sales": sales,
        "sales_corrections": corrections + corrections[:20],
        "issued_forecasts": forecasts,
        "till_lines": till_lines + till_lines[:30],
        "planner_questions": questions + questions[:20],
        "sku_lookups": lookups + lookups[:9],
        "model_weights": make_weight_rows("live", random_weights(1))
        + make_weight_rows("new", random_weights(2)),
    }
