"""Orders that arrive after month end and the resulting revenue restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.amounts import exact_sum
from panelcast.functions.periods import to_period
from panelcast.operators.panel import usable
from panelcast.streaming.runner import start

_TABLE_NAME = "late_orders"
_COLUMN_TYPES = {
    "order_id": "string",
    "category": "string",
    "period": "date",
    "received_month": "date",
    "received_at": "timestamp_ntz",
    "net_revenue": "double",
    "store_id": "bigint",
}


def filter_late_records(orders: DataFrame) -> DataFrame:
    """Return the valid records that were received after their booking month."""
    valid_orders = usable(orders).withColumn(
        "received_month", to_period(F.col("received_at"))
    )
    return valid_orders.filter(F.col("received_month") > F.col("period")).select(
        *_COLUMN_TYPES
    )


def start_late_orders_stream(
    orders: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append late records to a table in ``output_dir``. The file sink's log prevents duplicates."""
    writer = (
        filter_late_records(orders)
        .writeStream.format("parquet")
        .option("path", f"{output_dir}/{_TABLE_NAME}")
    )
    return start(writer, output_dir, _TABLE_NAME, trigger_interval)


def read_late_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records written by :func:`start_late_orders_stream`."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMN_TYPES.items())
    return spark.read.schema(schema).parquet(f"{output_dir}/{_TABLE_NAME}")


def aggregate_restatements(late_orders: DataFrame) -> DataFrame:
    """Count late records and sum their revenue by category, booking month and arrival month."""
    return late_orders.groupBy("category", "period", "received_month").agg(
        F.count("*").alias("n_late"), exact_sum("net_revenue").alias("late_revenue")
    )
