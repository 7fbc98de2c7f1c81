"""Small test datasets. All names, amounts and malformed records are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from panelcast.sources.tables import SCHEMAS

_ALL_SCHEMAS = {
    **SCHEMAS,
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_quantity double, l_extendedprice double, "
        "l_discount double"
    ),
    "orders": "o_orderkey bigint, o_orderdate timestamp_ntz",
    "part": "p_partkey bigint, p_type string",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    columns = (column.split() for column in _ALL_SCHEMAS[table_name].split(", "))
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns)
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), _ALL_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    for name in _ALL_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def add_file(data_dir: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Append rows to a table in the data directory as a new Parquet file."""
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        path / f"{len(list(path.iterdir()))}.parquet",
    )


def month(start: date, offset: int) -> date:
    year, month_index = divmod(start.year * 12 + start.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


def order(
    category: str | None, period: date, net_revenue: float | None, **overrides: object
) -> dict:
    return {
        "order_id": f"{category}-{period}",
        "order_date": period,
        "order_year": period.year,
        "order_month": period.month,
        "category": category,
        "net_revenue": net_revenue,
        "ticket": 10.0,
        "margin_pct": 20.0,
        "quantity": 1,
        "store_id": 1,
        "seller_id": 1,
        "received_at": datetime(period.year, period.month, 15),
        **overrides,
    }


def make_correction(
    correction_id: int, day: int, order_id: str, values: Mapping | None = None
) -> dict:
    """Return an upsert record with the given values, or a delete record if there are none."""
    return {
        **(values or {}),
        "correction_id": correction_id,
        "corrected_at": datetime(2025, 1, day),
        "change_kind": "upsert" if values else "delete",
        "order_id": order_id,
    }


def make_linear_orders(category: str, start: date, n_months: int) -> list[dict]:
    """Generate orders whose monthly measures grow linearly.

    Month i (1-based) has i orders, revenue 100 * i, ticket 10 + i and margin 20 + i.
    """
    return [
        order(
            category, month(start, i - 1), 100.0, ticket=10.0 + i, margin_pct=20.0 + i
        )
        for i in range(1, n_months + 1)
        for _ in range(i)
    ]


def make_seasonal_orders() -> list[dict]:
    """Generate six four-year series with 0.5% monthly growth and a 30% November-December uplift."""
    rng = random.Random(7)
    orders = []
    for level in (10, 20, 45, 90, 105, 165):
        for offset in range(48):
            period = month(date(2021, 1, 1), offset)
            revenue = level * 1000 * 1.005**offset * (1.3 if period.month > 10 else 1)
            revenue = round(revenue * rng.uniform(0.97, 1.03), 2)
            orders.append(order(f"line {level}", period, revenue))
    return orders


def make_edge_case_orders() -> list[dict]:
    """Generate orders with data quality issues.

    Covers gaps, duplicates, nulls, non-finite values, invalid months and near-identical names.
    """
    rng = random.Random(11)
    categories = [
        "Café",
        "Cafe\u0301",
        "café",
        "Café ",
        " ",
        "",
        '27", a/b 5%',
        "🎁",
        "\uff21",
        "*",
    ]
    orders = []
    for index, category in enumerate(categories):
        for offset in range(index, 48 - index % 3 * 5):
            period = month(date(2021, 1, 1), offset)
            n_records = 0 if rng.random() < 0.06 else rng.randint(2, 5)
            for _ in range(n_records * (4 if index == 0 else 1)):
                record = order(
                    category,
                    period,
                    round(rng.uniform(-20, 90 * (index + 1)), rng.choice([2, 2, 4])),
                    order_id=str(rng.randrange(1500) or ""),
                    ticket=round(rng.uniform(1, 50), 2),
                    margin_pct=round(rng.uniform(-5, 60), 1),
                    quantity=rng.randint(-2, 9),
                    store_id=rng.choice([1, 1, 1, 2, 2, 9]),
                    seller_id=rng.randint(1, 4),
                )
                record["received_at"] += timedelta(
                    days=rng.choice([0, 0, 0, 16, 17, 100])
                )
                if rng.random() < 0.15:
                    record[
                        rng.choice([key for key in record if key != "received_at"])
                    ] = None
                if rng.random() < 0.08:
                    measure = rng.choice(["net_revenue", "ticket", "margin_pct"])
                    record[measure] = rng.choice([math.nan, math.inf, -math.inf])
                if rng.random() < 0.02:
                    record.update(rng.choice([{"order_month": 13}, {"order_year": 24}]))
                orders += [record] * rng.choice([1] * 20 + [2, 3])
    for offset in range(30):
        period = month(date(2022, 7, 1), offset)
        amounts = {14: (0.1, 0.2, -0.3), 25: (-1.0,), 27: (None,)}.get(
            offset, (50.0 + offset,)
        )
        ticket = None if offset == 19 else 10.0
        orders += [
            order("cancels", period, amount, ticket=ticket) for amount in amounts
        ]
        orders.append(
            order("constant", period, 33.1, seller_id=None, note="same\nnote")
        )
    return [
        *orders,
        *make_linear_orders("short", date(2023, 1, 1), 12),
        *make_linear_orders("new", date(2023, 8, 1), 15),
    ]


def _make_edge_case_corrections(rng: random.Random, orders: list[dict]) -> list[dict]:
    corrections = []
    for correction_id in rng.sample(range(1000), 300):
        values = rng.choice(orders) if rng.random() < 0.7 else None
        record = make_correction(
            correction_id, rng.randint(1, 3), str(rng.randrange(1400, 1600)), values
        )
        record["change_kind"] = rng.choice(
            [record["change_kind"]] * 9 + ["delete", "UPSERT"]
        )
        corrections += [record] * rng.choice([1, 1, 1, 2])
    thirteenth_month_order = order("short", date(2024, 1, 1), 5.0)
    return [
        *corrections,
        make_correction(1000, 1, "constant-2023-01-01"),
        make_correction(1001, 1, "unknown", thirteenth_month_order),
    ]


def _make_edge_case_plans(rng: random.Random, orders: list[dict]) -> list[dict]:
    start_date = date(2024, 1, 1)
    edge_case_amounts = [33.1, 0, -5, math.nan, None]
    return [
        {
            "plan_id": plan_id,
            "team": rng.choice(["buying", "buying", "finance", "Finance", None]),
            "category": rng.choice(
                [rng.choice(orders)["category"], "cancels", "constant"]
            ),
            "plan_month": rng.choice(
                [start_date + timedelta(rng.randrange(450))] * 9 + [None]
            ),
            "planned_revenue": rng.choice([rng.randrange(900)] * 6 + edge_case_amounts),
            "submitted_at": datetime(2024, 1, rng.randint(1, 3)),
        }
        for plan_id in range(900)
    ]


def _make_edge_case_warehouse(rng: random.Random) -> dict[str, list[dict]]:
    def maybe_corrupt(value: float) -> float | None:
        return rng.choice([value] * 30 + [None, math.nan, math.inf])

    timestamps = [datetime(1999, 1, 1) + timedelta(hours=60 * i) for i in range(390)]
    return {
        "orders": [
            {"o_orderkey": i, "o_orderdate": ts}
            for i, ts in enumerate([*timestamps, None])
        ],
        "part": [
            {"p_partkey": i, "p_type": p_type}
            for i, p_type in enumerate(["A", "a", None])
        ],
        "lineitem": [
            {
                "l_orderkey": rng.randrange(400),
                "l_partkey": rng.choice([0, 0, 1, 1, 2, 3, None]),
                "l_quantity": maybe_corrupt(rng.choice([0, 1, 2, 2.9, 8, -2, -1.5])),
                "l_extendedprice": maybe_corrupt(round(rng.uniform(-9, 99), 3)),
                "l_discount": maybe_corrupt(rng.choice([0, 0, 0.05, 0.075, 0.1])),
            }
            for _ in range(1500)
        ],
    }
