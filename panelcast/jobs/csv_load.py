"""Load order CSV files, writing valid records to the orders table and quarantining the rest.

A third table tracks the loaded files. All three are updated in one atomic commit, so a file is
either both loaded and tracked or neither, and loading is idempotent.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.amounts import exact_sum
from panelcast.functions.periods import make_period
from panelcast.session import create_local_df
from panelcast.sources.order_csv import (
    HEADER_LINE,
    LINE_SCHEMA,
    ORDER_TYPES,
    file_headers,
    list_files,
    parse_lines,
    read_lines,
)
from panelcast.sources.tables import FILES_PER_BATCH
from panelcast.storage import Store, cached, scratch_scope
from panelcast.storage.store import MAX_FOLDERS

ORDERS = "orders"
QUARANTINE = "quarantine"
FILES = "files"
MALFORMED = "malformed"
UNUSABLE = "unusable"
LOADED = "loaded"


def load_folder(
    store: Store, folder: str, files_per_commit: int = FILES_PER_BATCH
) -> None:
    """Incrementally load new files from a folder; previously loaded files are not read."""
    load_files(store, folder, list_files(store.spark, folder), files_per_commit)
    create_tables(store)


def load_files(
    store: Store, folder: str, files: DataFrame, files_per_commit: int = FILES_PER_BATCH
) -> None:
    """Validate and commit the given files in batches, skipping any that are already loaded."""
    lines = read_lines(store.spark, folder)
    pending = _filter_new_files(store, files).orderBy("file").toLocalIterator()
    while file_names := [row.file for row in islice(pending, files_per_commit)]:
        batch_files = create_local_df(store.spark, zip(file_names), "file string")
        _commit_files(store, batch_files, lines.filter(F.col("file").isin(file_names)))


def create_tables(store: Store) -> None:
    """Create the three tables empty if no file has been loaded yet, so that they can be read."""
    if FILES not in store.tables:
        empty_df = create_local_df(store.spark, [], LINE_SCHEMA)
        _commit_files(store, empty_df, empty_df)


def summarize_by_file(store: Store, source: Column | str = "file") -> DataFrame:
    """Count stored records by outcome and sum the loaded revenue, per file or ``source``."""
    loaded = store.read(ORDERS).select(
        "file", F.lit(LOADED).alias("outcome"), "net_revenue"
    )
    entries = loaded.unionByName(
        store.read(QUARANTINE).select("file", "outcome"), allowMissingColumns=True
    ).unionByName(store.read(FILES).select("file"), allowMissingColumns=True)
    return entries.groupBy(source).agg(
        F.count("outcome").alias("n_records"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in (MALFORMED, UNUSABLE, LOADED)
        ),
        exact_sum("net_revenue").alias("loaded_revenue"),
    )


def summarize_by_month(orders: DataFrame) -> DataFrame:
    """Return record, file and category counts and total revenue per booking month."""
    return orders.groupBy("period").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("file").alias("n_files"),
        F.count_distinct("category").alias("n_categories"),
        exact_sum("net_revenue").alias("revenue"),
    )


@scratch_scope()
def _commit_files(store: Store, files: DataFrame, lines: DataFrame) -> None:
    headers = file_headers(files, lines)
    with cached(_validate_records(parse_lines(lines, headers))) as records:
        is_loaded = F.col("outcome") == LOADED
        is_header = F.col("reason") == HEADER_LINE
        orders = records.filter(is_loaded).select("file", *ORDER_TYPES, "period")
        rejected = records.filter(~is_loaded).select(
            "file", "line", "outcome", "reason"
        )
        # Skip each file's header once; quarantine any repeats of it as malformed records.
        header_rows = headers.select(
            "file", "header", F.lit(MALFORMED), F.lit(HEADER_LINE)
        )
        repeated_headers = rejected.filter(is_header).exceptAll(header_rows)
        quarantine = rejected.filter(~is_header).union(repeated_headers)
        store.commit(append={ORDERS: orders, QUARANTINE: quarantine, FILES: headers})
    if len(store.folders(FILES)) > MAX_FOLDERS:
        store.commit(replace={FILES: store.read(FILES)})


def _filter_new_files(store: Store, files: DataFrame) -> DataFrame:
    return (
        files.join(store.read(FILES), "file", "left_anti")
        if FILES in store.tables
        else files
    )


def _validate_records(records: DataFrame) -> DataFrame:
    """Add ``period``, ``outcome`` and ``reason``; only rejected records keep their raw line."""
    period = make_period(F.col("order_year"), F.col("order_month"))
    validation_error = F.when(F.col("category").isNull(), "null_category").when(
        period.isNull(), "bad_period"
    )
    parse_error = F.col("fault")
    reason = F.coalesce(parse_error, validation_error)
    outcome = (
        F.when(reason.isNull(), LOADED)
        .when(parse_error.isNull(), UNUSABLE)
        .otherwise(MALFORMED)
    )
    line = F.when(reason.isNotNull(), F.col("line"))
    validation_columns = {
        "period": period,
        "outcome": outcome,
        "reason": reason,
        "line": line,
    }
    return records.withColumns(validation_columns).drop("fault")
