"""Readers for the retail tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

_ORDER_VALUE_SCHEMA = (
    "order_date date, order_year int, order_month int, category string, net_revenue double, "
    "ticket double, margin_pct double, quantity bigint, store_id bigint, seller_id bigint"
)

SCHEMAS = {
    "retail_orders": f"order_id string, {_ORDER_VALUE_SCHEMA}, received_at timestamp_ntz, note string",
    "order_corrections": (
        "correction_id bigint, corrected_at timestamp_ntz, change_kind string, order_id string, "
        + _ORDER_VALUE_SCHEMA
    ),
    "order_csv_lines": "file_id bigint, line_no bigint, line_text string",
    "revenue_plans": (
        "plan_id bigint, team string, category string, plan_month date, planned_revenue double, "
        "submitted_at timestamp_ntz"
    ),
    "category_catalog": "category string, department string",
    "retail_stores": "store_id bigint, store_name string, territory string",
}

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table's existing and newly added files as a stream."""
    # The braces make the path a glob, which the file source accepts even for a single file.
    reader = create_file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips those over a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
