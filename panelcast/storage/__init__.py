"""Scratch space and Parquet tables with atomic commits."""

from panelcast.storage.keyed import KeyedTable
from panelcast.storage.scratch import (
    Scratch,
    cached,
    materialize,
    materialize_by,
    scratch_scope,
    staged,
)
from panelcast.storage.store import Buckets, Step, Store

__all__ = [
    "Buckets",
    "KeyedTable",
    "Scratch",
    "Step",
    "Store",
    "cached",
    "materialize",
    "materialize_by",
    "scratch_scope",
    "staged",
]
