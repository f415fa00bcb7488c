"""Streaming upload ingestion, using the same validation as the batch pipeline."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators.uploads import summarize_retailer_uploads
from tillcast.plans.retailers import RetailerStore, receive_uploads
from tillcast.streaming.runner import AVAILABLE_NOW_TRIGGER, start


def start_upload_ingest(
    feed: DataFrame, output: str, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Update the ``RetailerStore`` at ``output``. Its ``verdicts`` table makes replays idempotent."""
    store = RetailerStore(feed.sparkSession, output)
    return start(
        feed, lambda uploads, _: receive_uploads(uploads, store), output, trigger
    )


def summarize_upload_status(store: RetailerStore) -> DataFrame:
    """Return each retailer's total and accepted upload counts and a summary of current sales."""
    upload_counts = summarize_retailer_uploads(store.verdicts.read()).select(
        "retailer_id", "uploads", "accepted"
    )
    sales_summary = (
        store.current.read()
        .groupBy("retailer_id")
        .agg(
            F.max("upload_id").alias("current_upload_id"),
            count("*").alias("row_count"),
            F.sum("units_sold").alias("total_units"),
            F.max("sale_date").alias("date_max"),
        )
    )
    return upload_counts.join(sales_summary, "retailer_id", "left")
