"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import create_local_df

_SYLLABLES = "ba be ko ku mi mo na ne pa pu ra ri sa so ta tu vé wo ya zü".split()

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    "score label fingerprint component_id node cell salt row row_key place leaks secrets piece "
    "start length ids offset sequence_id shard rank n_tokens n_bytes content_digest holder "
    "selected word key"
).split()


def prose(seed: int, n_words: int) -> str:
    """Generate random words of one to three syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("other") for name in [*CLASHING_NAMES, "odd.name"]}
    )


def sort_rows(rows: Iterable) -> list:
    """Return the rows as tuples, sorted by a null-safe key."""
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "One"),
    (5, "two  WORDS\n"),
    (6, "ÀÉ İß \u00a0 \u2003 日本語 🎁🎁 e\u0301 \x00 \x1c <|endoftext|> it's 42"),
    (7, prose(7, 40)),
    (7, prose(7, 40)),
    (8, prose(7, 40)),
    (None, prose(9, 40)),
    (None, None),
    (-(2**63), prose(10, 120_000)),
    (2**63 - 1, "x" * 30_000),
]
