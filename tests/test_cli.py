import json

import pytest

from tests.builders import (
    make_dataframe,
    make_sales_csv,
    series,
    weekly_pattern,
    write_tables,
)
from tillcast.cli import main
from tillcast.sources.files import write_table
from tillcast.sources.versions import VersionStore
from tillcast.streaming.sales import read_clean_sales


@pytest.fixture
def run(spark, capsys):
    def run_job(*arguments) -> str:
        assert main(list(map(str, arguments)), spark) == 0
        return capsys.readouterr().out

    return run_job


def test_export_pipeline_end_to_end(spark, run, tmp_path):
    export = tmp_path / "export.csv"
    output = tmp_path / "out"
    export.write_text(
        make_sales_csv(
            {"tea": weekly_pattern(40), "jam": weekly_pattern(40, level=500)}
        )
    )
    train_summary = json.loads(
        run("train", export, output, "--format", "export", "--epochs", 3)
    )
    assert train_summary["skus"] == 2
    assert len(json.loads(run("show", output, "--sku", "tea"))["forecast"]) == 14
    assert "1. jam" in run("ask", output, "What should I reorder?")
    assert json.loads(run("plan", output))["top_sku"] == "jam"

    version_dir = VersionStore(spark, f"{output}/forecast").current_folder()
    weights_path = f"{version_dir}/model/model_weights.parquet"
    forecast_json = run(
        "forecast",
        export,
        weights_path,
        output,
        "--format",
        "export",
        "--model",
        "trained",
    )
    assert json.loads(forecast_json)["overall_mae"] == pytest.approx(
        train_summary["overall_mae"], abs=0.011
    )


def test_etl_reads_csv_files_and_tables(spark, run, tmp_path):
    sales_df = make_dataframe(spark, "retail_sales", series("tea", [1, 2, -3]))
    sales_df.createOrReplaceTempView("sales_lines")
    write_table(sales_df, str(tmp_path / "feed"), "csv")
    write_table(sales_df.drop("received_at"), str(tmp_path / "handed"), "csv")
    for source, source_format in [
        ("sales_lines", "table"),
        (tmp_path / "feed", "csv"),
        (tmp_path / "handed", "csv"),
    ]:
        profile = json.loads(
            run("etl", source, tmp_path / "out", "--format", source_format)
        )
        assert (profile["rows_read"], profile["feature_rows"]) == (3, 2)


def test_rejected_export_fails_with_reason(spark, tmp_path, capsys):
    (tmp_path / "export.csv").write_text(make_sales_csv({"tea": [1, 2]}))
    arguments = [
        "etl",
        str(tmp_path / "export.csv"),
        str(tmp_path / "out"),
        "--format",
        "export",
    ]
    assert main(arguments, spark) == 1
    assert "short_history: tea" in capsys.readouterr().err


def test_retailer_upload_ask_and_reset_end_to_end(spark, run, tmp_path, capsys):
    input_dir = tmp_path / "in"
    store_dir = tmp_path / "out"
    (input_dir / "7").mkdir(parents=True)
    (input_dir / "7" / "sales.csv").write_text(
        make_sales_csv({"tea": weekly_pattern(30)})
    )
    assert json.loads(run("uploads", input_dir, store_dir)) == {
        "status": "accepted",
        "count": 1,
    }
    assert (
        json.loads(run("show", store_dir, "--retailer", 7, "--sku", "tea"))["place"]
        == 1
    )
    assert main(["show", str(store_dir), "--retailer", "8"], spark) == 1
    assert "Retailer 8 has no forecast" in capsys.readouterr().err

    (input_dir / "7" / "newer.csv").write_text(
        make_sales_csv({"jam": weekly_pattern(30)})
    )
    (input_dir / "7" / "newest.csv").write_text("junk")
    run("uploads", input_dir, store_dir)
    assert "1. jam" in run("ask", store_dir, "--retailer", 7, "What should I reorder?")
    run("reset", store_dir, "--retailer", 7)
    board_df = spark.read.parquet(
        f"{VersionStore(spark, f'{store_dir}/reports').current_folder()}/board"
    )
    assert board_df.select("retailer_id", "sku_id", "place").collect() == [
        (7, "tea", 1)
    ]


def test_stream_and_report_commands(spark, run, tmp_path):
    data_dir = write_tables(tmp_path / "data", retail_sales=series("tea", [1, 2, -3]))
    run("stream", "clean-sales", data_dir, tmp_path / "out")
    assert read_clean_sales(spark, str(tmp_path / "out")).count() == 2
    assert "tea" in run("report", "series_attributes", data_dir)
