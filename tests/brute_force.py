"""Slow, obvious versions of what SQL cannot state. They share no code with the library."""

import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np

NINE = "date store_id sku_id sku_name category unit_price units_sold revenue promo_flag".split()
REQUIRED = ["date", "sku_id", "units_sold"]


def round2(value: float | None) -> float | None:
    return None if value is None else round(value * 100) / 100


def parse_csv(text: str | None) -> tuple[list[str], list[dict]] | None:
    """The header and the records by header name, read character by character."""
    if text is None:
        return None
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    records, fields, field, state, at = [], [], "", "start", 0
    while at <= len(text):
        character = text[at : at + 1]
        pair = text[at : at + 2]
        at += 1
        if state == "quoted":
            if not character:
                return None
            if pair == '""':
                at += 1
            if character == '"' and pair != '""':
                state = "plain"
            else:
                field += character
        elif character in ("", "\n") or pair == "\r\n":
            at += pair == "\r\n"
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        elif character == ",":
            fields, field, state = [*fields, field], "", "start"
        elif character == '"' and state == "start":
            state = "quoted"
        else:
            field, state = field + character, "plain"
    if not records or max(map(len, records)) > len(records[0]):
        return None
    header = [name.strip().lower() for name in records[0]]
    padded = (fields + [""] * len(header) for fields in records[1:])
    return header, [
        {n: fields[header.index(n)] or None for n in header} for fields in padded
    ]


def to_number(text: str | None) -> float | None:
    if not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text or "", re.ASCII
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def to_date(text: str | None) -> date | None:
    text = (text or "").strip(" \t\r\n\f\v")
    spellings = {
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d": "%Y-%m-%d %H:%M:%S",
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d": "%Y-%m-%dT%H:%M:%S",
        r"\d{4}/\d\d?/\d\d?": "%Y/%m/%d",
        r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    }
    for shape, pattern in spellings.items():
        if re.fullmatch(shape, text, re.ASCII):
            try:
                return datetime.strptime(text, pattern).date()
            except ValueError:
                return None
    return None


def canonical(cells: dict) -> dict:
    units, price, revenue, flag = (
        to_number(cells.get(name))
        for name in ("units_sold", "unit_price", "revenue", "promo_flag")
    )
    price = 100.0 if price is None else price
    if revenue is None and units is not None:
        revenue = units * price
    return {
        "sale_date": to_date(cells.get("date")),
        "store_id": cells.get("store_id", "STR-UPLOAD-01"),
        "sku_id": cells.get("sku_id"),
        "sku_name": cells.get("sku_name", cells.get("sku_id")),
        "category": cells.get("category", "General"),
        "unit_price": price,
        "units_sold": units,
        "revenue": round2(revenue),
        "promo_flag": int(flag) if flag and -(2**31) <= int(flag) < 2**31 else 0,
    }


def validate(upload: dict) -> tuple[str, str | None, list[dict]]:
    """An upload's status, its detail, and its canonical rows if it is accepted."""
    if not (upload["file_name"] or "").lower().endswith(".csv"):
        return "not_csv", None, []
    parsed = parse_csv(upload["csv_text"])
    if parsed is None:
        return "unreadable", None, []
    rows = [
        canonical(cells) | {"row_no": n} for n, cells in enumerate(parsed[1], start=1)
    ]
    missing = [name for name in REQUIRED if name not in parsed[0]]
    counts = Counter(row["sku_id"] for row in rows if row["sku_id"] is not None)
    short = sorted(sku for sku, count in counts.items() if count < 30)
    faults = [
        (not rows, "empty", None),
        (missing, "missing_columns", ", ".join(missing)),
        (any(row["sale_date"] is None for row in rows), "bad_dates", None),
        (any(row["units_sold"] is None for row in rows), "bad_units", None),
        (short, "short_history", ", ".join(short[:5])),
    ]
    return next(
        ((s, detail, []) for applies, s, detail in faults if applies),
        ("accepted", None, rows),
    )


def clean(rows: list[dict], order: str = "line_id") -> dict[tuple, dict]:
    kept = {}
    for row in sorted(rows, key=lambda row: row[order]):
        units = row["units_sold"]
        if (
            None not in (row["sale_date"], row["sku_id"], units)
            and 0 <= units < math.inf
        ):
            kept.setdefault((row["sale_date"], row["store_id"], row["sku_id"]), row)
    return kept


def all_series(sales: list[dict], min_rows: int, per_store: bool = False) -> dict:
    def in_time(row: dict) -> tuple:
        return row["sale_date"], row["store_id"] is not None, row["store_id"]

    groups = defaultdict(list)
    for row in sorted(clean(sales).values(), key=in_time):
        groups[(row["sku_id"], row["store_id"]) if per_store else row["sku_id"]].append(
            row
        )
    return {key: rows for key, rows in groups.items() if len(rows) >= min_rows}


def units_of(rows: list[dict]) -> list[float]:
    return [row["units_sold"] for row in rows]


def scaler(units: list[float]) -> tuple[float, float]:
    return statistics.fmean(units), statistics.pstdev(units) or 1.0


def windows(units: list[float]) -> list[tuple[list[float], float]]:
    mean, scale = scaler(units)
    scaled = [(value - mean) / scale for value in units]
    return [(scaled[n - 14 : n], scaled[n]) for n in range(14, len(scaled))]


def models(weight_rows: list[dict]) -> dict[str, dict]:
    named = defaultdict(dict)
    for row in weight_rows:
        named[row["model_name"]][row["tensor_name"]] = np.reshape(
            row["weights"], row["dims"]
        )
    return named


def network(model: dict, values: list[float]) -> float:
    def sigmoid(a):
        return 1 / (1 + np.exp(-a))

    h = c = np.zeros(64)
    for x in values:
        gates = (
            x * model["lstm_kernel"][0]
            + h @ model["lstm_recurrent"]
            + model["lstm_bias"]
        )
        i, f, g, o = gates.reshape(4, 64)
        c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
        h = sigmoid(o) * np.tanh(c)
    dense = np.maximum(0, h @ model["dense_kernel"] + model["dense_bias"])
    return (dense @ model["out_kernel"] + model["out_bias"]).item()


def recurse(
    model: dict, known: list[float], fitted: tuple[float, float], steps: int = 14
) -> list:
    values, (mean, scale) = list(known), fitted
    for _ in range(steps):
        prediction = network(model, [(value - mean) / scale for value in values[-14:]])
        values.append(max(0.0, prediction * scale + mean))
    return values[-steps:]


def errors(predicted: list[float], actual: list[float]) -> tuple[float, float]:
    """The mean absolute and the root mean squared difference."""
    misses = np.subtract(predicted, actual)
    return float(np.abs(misses).mean()), float(np.sqrt((misses**2).mean()))
