"""Input loaders and publishing helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.scoring import Network
from tillcast.models.store import load_network
from tillcast.operators.cleaning import clean_sales
from tillcast.operators.series import (
    TrainingSet,
    prepare_series,
    split_windows,
    training_windows,
)
from tillcast.sources.files import read_table, write_table
from tillcast.sources.scratch import scratch_folder
from tillcast.sources.tables import load_table
from tillcast.sources.versions import VersionStore


def load_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "retail_sales")


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(load_raw_sales(spark, data_dir))


def sku_windows(
    spark: SparkSession, data_dir: str, num_tasks: int | None = None
) -> DataFrame:
    return training_windows(*prepare_series(load_raw_sales(spark, data_dir), num_tasks))


def pooled_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return split_windows(*prepare_series(load_raw_sales(spark, data_dir)))


def issued_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "issued_forecasts")


def load_live_network(spark: SparkSession, data_dir: str) -> Network:
    return load_network(load_table(spark, data_dir, "model_weights"), "live")


def published(df: DataFrame, name: str, file_format: str = "parquet") -> DataFrame:
    """Publish ``df`` as the table ``name`` in scratch space and read it back."""
    spark = df.sparkSession
    with VersionStore(spark, scratch_folder(spark, name)).publishing() as folder:
        write_table(df, folder, file_format)
    return read_table(spark, folder, df.schema, file_format)
