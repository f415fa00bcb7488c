"""Tests for upload ingestion, checked against a character-by-character reference parser."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tests import brute_force as slow
from tests.builders import (
    make_dataframe,
    read_rows,
    make_sales_csv,
    make_upload,
    write_tables,
)
from tests.comparing import assert_same_rows
from tillcast.operators.intake import RejectedSales, ingest
from tillcast.operators.uploads import unreadable_uploads, parse_upload_rows
from tillcast.queries import intake, streams
from tillcast.sources.sales_files import read_sales_csv
from tillcast.sources.tables import COLUMN_BY_HEADER
from tillcast.sources.uploads import load_uploads

VALID_CSV = make_sales_csv({"007": range(30), "7": [-1, *range(30)]})


def make_edge_case_uploads() -> list[dict]:
    """Build synthetic uploads, most of them deliberately malformed."""
    csv_texts = [
        None,
        "\r\n\n",
        "date,sku_id\n",
        "date;sku_id;units_sold\n1;2;3",
        "\N{BYTE ORDER MARK}"
        + VALID_CSV.replace("\n", "\r\n").replace("date", '" DATE\t"'),
        VALID_CSV.replace(
            "units_sold", "units_sold,Store_Id,sku_id,revenue,,promo_flag"
        ),
        VALID_CSV + "2025/3/1,007,99\n3/31/2025,,5\n",
        VALID_CSV + "2025-02-30,007,x\n",
        VALID_CSV + "2025-03-01,007\n",
        VALID_CSV + "2025-03-01,007,1,\n",
        VALID_CSV + '2025-03-01,"007,1\n',
        VALID_CSV + " \n",
        make_sales_csv({name: [1] for name in "gfedcbaZ"}),
        make_sales_csv({"007": [0, 1, 5, *range(3, 33)]}),
    ]
    uploads = [
        make_upload(n, text, retailer=n % 2, offset=-n // 4)
        for n, text in enumerate(csv_texts)
    ]
    file_names = [None, "a/b.CSV", "sales.csv\n", "csv", ".csv"]
    uploads += [
        make_upload(20 + n, VALID_CSV, retailer=2, file_name=name)
        for n, name in enumerate(file_names)
    ]

    rng = random.Random(5)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", "a", "é", " ", "\\"]
    for n in range(400):
        fuzz_text = "".join(rng.choices(tokens, k=rng.randrange(14)))
        header = rng.choice(
            ["", "sku_id,category,date,units_sold\n", "sku_id,sku_name"]
        )
        uploads.append(make_upload(100 + n, header + fuzz_text, retailer=3))
    return uploads


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("uploads"), sales_uploads=make_edge_case_uploads()
    )


@pytest.fixture(params=["small_data", "odd_dir"])
def uploads_dir(request) -> str:
    if request.param == "odd_dir":
        request.getfixturevalue("eager_splitting")
    return request.getfixturevalue(request.param)


def read_parseable_uploads(data_dir: str) -> list[tuple[dict, list[str], list[dict]]]:
    parsed = (
        (upload, slow.parse_csv(upload["csv_text"]))
        for upload in read_rows(data_dir, "sales_uploads")
    )
    return [(upload, *content) for upload, content in parsed if content]


def accepted_by_retailer(data_dir: str) -> dict[int, list[tuple[int, list[dict]]]]:
    uploads = read_rows(data_dir, "sales_uploads")
    accepted = defaultdict(list)
    for upload in sorted(
        uploads, key=lambda upload: (upload["uploaded_at"], upload["upload_id"])
    ):
        if rows := slow.validate(upload)[2]:
            accepted[upload["retailer_id"]].append((upload["upload_id"], rows))
    return accepted


def test_parsed_rows_and_short_history(spark, uploads_dir):
    expected = [
        {"upload_id": upload["upload_id"], "row_no": n}
        | {column: record.get(name) for name, column in COLUMN_BY_HEADER.items()}
        for upload, _, records in read_parseable_uploads(uploads_dir)
        for n, record in enumerate(records, start=1)
    ]
    assert_same_rows(intake.read_upload_rows(spark, uploads_dir), expected)

    counts = Counter(
        (row["upload_id"], row["sku_id"]) for row in expected if row["sku_id"]
    )
    short_history_rows = [
        dict(upload_id=u, sku_id=s, row_count=n)
        for (u, s), n in counts.items()
        if n < 30
    ]
    assert_same_rows(intake.short_history(spark, uploads_dir), short_history_rows)


def test_header_report(spark, uploads_dir):
    expected = [
        {
            "upload_id": upload["upload_id"],
            "header_names": header,
            "missing_required": sorted(set(slow.REQUIRED_COLUMNS) - set(header)),
            "defaulted": sorted(
                set(slow.SALES_COLUMNS) - set(slow.REQUIRED_COLUMNS) - set(header)
            ),
            "dropped": sorted(set(header) - set(slow.SALES_COLUMNS)),
            "row_count": len(records),
        }
        for upload, header, records in read_parseable_uploads(uploads_dir)
    ]
    assert_same_rows(intake.upload_header_report(spark, uploads_dir), expected)


def test_bad_records(spark, uploads_dir):
    validated_rows = [
        dict(upload_id=upload["upload_id"], row_no=n, retailer_id=upload["retailer_id"])
        | dict(
            sku_id=record["sku_id"],
            date_text=record["date"],
            units_text=record["units_sold"],
        )
        | dict(bad_date=slow.to_date(record["date"]) is None)
        | dict(bad_units=slow.to_number(record["units_sold"]) is None)
        for upload, header, records in read_parseable_uploads(uploads_dir)
        if set(slow.REQUIRED_COLUMNS) <= set(header)
        for n, record in enumerate(records, start=1)
    ]
    expected = [row for row in validated_rows if row["bad_date"] or row["bad_units"]]
    assert_same_rows(intake.upload_bad_records(spark, uploads_dir), expected)


def test_validation_results(spark, uploads_dir):
    expected = []
    for upload in read_rows(uploads_dir, "sales_uploads"):
        status, detail, rows = slow.validate(upload)
        profile = dict.fromkeys(
            ["row_count", "skus", "date_min", "date_max", "saved_as"]
        )
        if rows:
            sale_dates, name = [row["sale_date"] for row in rows], upload[
                "file_name"
            ].split("/")[-1]
            profile = {
                "row_count": len(rows),
                "skus": len({row["sku_id"] for row in rows} - {None}),
                "date_min": min(sale_dates),
                "date_max": max(sale_dates),
                "saved_as": f"{upload['uploaded_at']:%Y%m%d_%H%M%S}_{name}",
            }
        ids = {name: upload[name] for name in ("upload_id", "retailer_id")}
        expected.append(ids | {"status": status, "detail": detail} | profile)
    assert_same_rows(intake.ingest_uploads(spark, uploads_dir), expected)


def test_current_sales(spark, uploads_dir):
    expected = [
        {"retailer_id": retailer_id, "upload_id": uploads[-1][0]} | row
        for retailer_id, uploads in accepted_by_retailer(uploads_dir).items()
        for row in uploads[-1][1]
    ]
    assert_same_rows(intake.replace_current_sales(spark, uploads_dir), expected)


def test_changes_between_uploads(spark, uploads_dir):
    expected = []
    for retailer_id, uploads in accepted_by_retailer(uploads_dir).items():
        for (previous_id, previous_rows), (upload_id, current_rows) in zip(
            [(None, []), *uploads], uploads
        ):
            old, new = slow.clean(previous_rows, "row_no"), slow.clean(
                current_rows, "row_no"
            )
            match_counts = Counter(
                old[k]["units_sold"] == new[k]["units_sold"] for k in old.keys() & new
            )
            expected.append(
                dict(
                    upload_id=upload_id,
                    retailer_id=retailer_id,
                    previous_upload_id=previous_id,
                )
                | dict(added=len(new.keys() - old), removed=len(old.keys() - new))
                | dict(restated=match_counts[False], unchanged=match_counts[True])
            )
    assert_same_rows(intake.upload_changes(spark, uploads_dir), expected)


def test_streamed_uploads(spark, small_data):
    upload_counts = Counter(
        upload["retailer_id"] for upload in read_rows(small_data, "sales_uploads")
    )
    accepted = accepted_by_retailer(small_data)
    expected = []
    for retailer_id, count in upload_counts.items():
        upload_id, rows = (accepted[retailer_id] or [(None, [])])[-1]
        expected.append(
            dict(
                retailer_id=retailer_id,
                uploads=count,
                accepted=len(accepted[retailer_id]),
            )
            | dict(current_upload_id=upload_id, row_count=len(rows) or None)
            | dict(total_units=sum(slow.get_units(rows)) if rows else None)
            | dict(date_max=max((row["sale_date"] for row in rows), default=None))
        )
    assert_same_rows(streams.stream_upload_ingest(spark, small_data), expected)


def test_restored_baseline(spark, small_data):
    expected = []
    for retailer_id, uploads in accepted_by_retailer(small_data).items():
        rows_by_product, group_cols = defaultdict(list), (
            "sku_id",
            "sku_name",
            "category",
            "unit_price",
        )
        for row in slow.clean(uploads[0][1], "row_no").values():
            rows_by_product[tuple(row[name] for name in group_cols)].append(row)
        for product_key, rows in rows_by_product.items():
            units = sum(slow.get_units(rows))
            expected.append(
                dict(
                    zip(group_cols, product_key),
                    retailer_id=retailer_id,
                    upload_id=uploads[0][0],
                )
                | dict(
                    total_units=units, total_revenue=sum(row["revenue"] for row in rows)
                )
                | dict(avg_daily_units=units / len(rows))
                | dict(last_date=max(row["sale_date"] for row in rows))
            )
    assert_same_rows(intake.restore_baseline_sales(spark, small_data), expected)


def test_large_file_with_large_quoted_field_preserves_row_order(spark):
    large_field = 'x"\n,' * 100_000
    records = [f"{n},plain" for n in range(1, 20_001)]
    records[12_344] = '12345,"' + large_field.replace('"', '""') + '"'
    text = "\n".join(["sku_id,sku_name", *records])
    rows = parse_upload_rows(
        make_dataframe(spark, "sales_uploads", [make_upload(1, text)])
    ).collect()
    assert sorted(row.row_no for row in rows) == list(range(1, 20_001))
    assert all(row.sku_id == str(row.row_no) for row in rows)
    assert [row.sku_name for row in rows if row.sku_name != "plain"] == [large_field]


def test_validates_every_file_in_upload_directory(spark, tmp_path):
    accepted_paths = ["12/march.csv", "7/_jan.csv", "7/.feb.csv", "7/2026/mär 100%.csv"]
    no_retailer_paths = ["acme/apr.csv", "may.csv"]
    contents = dict.fromkeys(accepted_paths + no_retailer_paths, VALID_CSV.encode())
    for name, content in (
        contents | {"34/latin.csv": b"caf\xe9", "7/empty.csv": b""}
    ).items():
        path = tmp_path / "in box" / "sales_uploads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (0, 86_400))
    data_dir = str(tmp_path / "in box")
    uploads_df = load_uploads(spark, data_dir)
    assert uploads_df.dtypes == make_dataframe(spark, "sales_uploads", []).dtypes
    march_upload = uploads_df.filter("retailer_id = 12").first()
    assert march_upload[1:] == (12, datetime(1970, 1, 2), "march.csv", VALID_CSV)

    results_df = intake.ingest_uploads(spark, data_dir).join(
        uploads_df.drop("retailer_id"), "upload_id"
    )
    assert {
        row.file_name: (row.retailer_id, row.status) for row in results_df.collect()
    } == {
        "march.csv": (12, "accepted"),
        **dict.fromkeys(["_jan.csv", ".feb.csv", "2026/mär 100%.csv"], (7, "accepted")),
        **dict.fromkeys(no_retailer_paths, (None, "no_retailer")),
        "latin.csv": (34, "unreadable"),
        "empty.csv": (7, "unreadable"),
    }
    unreadable_rows = unreadable_uploads(uploads_df).collect()
    assert {row.file_name for row in unreadable_rows} == {"latin.csv", "empty.csv"}
    assert intake.read_upload_rows(spark, data_dir).count() == 61 * len(contents)


def test_validation_is_consistent_across_table_directory_and_file_sources(
    spark, tmp_path
):
    csv_texts = [row["csv_text"] or "" for row in make_edge_case_uploads()][:14]
    csv_texts += [
        VALID_CSV + '2025-03-01,"two\nlines",1\n',
        VALID_CSV + '2025-03-01,"open,1\n',
    ]
    csv_texts += [VALID_CSV + "a,b,1,200"]
    input_dir = tmp_path / "files" / "sales_uploads"
    single_file_results = {}
    for n, text in enumerate(csv_texts):
        (input_dir / str(n)).mkdir(parents=True)
        (input_dir / str(n) / "sales.csv").write_bytes(text.encode())
        try:
            ingested = ingest(
                read_sales_csv(spark, str(input_dir / str(n) / "sales.csv"))
            )
            single_file_results[n] = ("accepted", ingested.profile.first().row_count)
        except RejectedSales as error:
            single_file_results[n] = (error.status, None)
    uploads = [make_upload(n, text, retailer=n) for n, text in enumerate(csv_texts)]
    for data_dir in (
        str(input_dir.parent),
        write_tables(tmp_path / "table", sales_uploads=uploads),
    ):
        results = intake.ingest_uploads(spark, data_dir).collect()
        assert {
            row.retailer_id: (row.status, row.row_count) for row in results
        } == single_file_results
