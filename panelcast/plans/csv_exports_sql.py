"""DuckDB reference SQL for the queries in :mod:`.csv_exports`."""

from panelcast.plans.inputs_sql import (
    FEATURE_LIST,
    SPLIT,
    VALID_MONTH,
    decimal_sum,
    build_features_cte,
    build_panel_cte,
)
from panelcast.sources.order_csv import CSV_COLUMNS, MISSING, ORDER_TYPES

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_TYPE_PATTERNS = {
    "string": "(?s).*",
    "date": r"\d{4}-\d\d-\d\d",
    "int": r"[+-]?\d+(\.0)?",
    "bigint": r"[+-]?\d+(\.0)?",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?",
}
_RAW_FIELD_EXPRS = ", ".join(
    f"list_filter([fields[list_position(names, '{header}')]], lambda x: x NOT IN {MISSING})[1] "
    f"AS {column}_text"
    for header, (column, _) in CSV_COLUMNS.items()
)
_CAST_EXPRS = ", ".join(
    f"CASE WHEN regexp_full_match({column}_text, '{_TYPE_PATTERNS[data_type]}') "
    f"THEN try_cast({column}_text AS {data_type}) END AS {column}"
    for column, data_type in ORDER_TYPES.items()
)
_ALL_CASTS_VALID = " AND ".join(
    f"({name} IS NULL) = ({name}_text IS NULL)" for name in ORDER_TYPES
)

_RECORDS_CTE = f"""WITH RECURSIVE
    split AS (
        SELECT *, CASE WHEN line_text SIMILAR TO '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*' THEN list_transform(
            regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1),
            lambda x: if(x[1] = '"', replace(x[2:-2], '""', '"'), x)) END AS fields
        FROM order_csv_lines WHERE line_text <> ''),
    headers AS (SELECT file_id, line_text AS header, fields AS names FROM split WHERE line_no = 1),
    texts AS (
        SELECT file_id, len(fields) = len(names) AND line_text <> header AS has_shape, {_RAW_FIELD_EXPRS}
        FROM split LEFT JOIN headers USING (file_id) WHERE line_no <> 1),
    records AS (
        SELECT file_id, {_CAST_EXPRS}, coalesce(has_shape AND {_ALL_CASTS_VALID}, false) AS is_well_formed
        FROM texts),
    well_formed AS (SELECT * EXCLUDE (is_well_formed) FROM records WHERE is_well_formed),
    {build_panel_cte("well_formed")}"""

READ_ORDERS_CSV = f"{_RECORDS_CTE} SELECT * FROM well_formed"

BUILD_TRAINING_TABLES = f"""{_RECORDS_CTE}, {build_features_cte()}
SELECT category, period, {SPLIT} AS split, revenue, {FEATURE_LIST} FROM features"""

LOAD_ORDERS_CSV = f"""{_RECORDS_CTE},
    judged AS (
        SELECT file_id, is_well_formed,
            is_well_formed AND category IS NOT NULL AND ({VALID_MONTH}) IS TRUE AS is_loaded,
            CASE WHEN is_loaded THEN net_revenue END AS amount
        FROM records)
SELECT file_id, count(is_well_formed) AS n_records,
    count(*) FILTER (NOT is_well_formed) AS n_malformed,
    count(*) FILTER (is_well_formed AND NOT is_loaded) AS n_unusable,
    count(*) FILTER (is_loaded) AS n_loaded, coalesce({decimal_sum("amount")}, 0) AS loaded_revenue
FROM (SELECT DISTINCT file_id FROM order_csv_lines) LEFT JOIN judged USING (file_id)
GROUP BY file_id"""

STREAM_LOAD_ORDERS_CSV = f"""{_RECORDS_CTE}
SELECT period, count(*) AS n_records, count(DISTINCT file_id) AS n_files,
    count(DISTINCT category) AS n_categories, coalesce({decimal_sum("net_revenue")}, 0) AS revenue
FROM usable GROUP BY period"""
