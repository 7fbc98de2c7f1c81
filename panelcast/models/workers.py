"""Keeping down what each of the hundreds of short jobs of a fit costs beside its own work."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark import Broadcast, SparkContext, cloudpickle

# Imports leave more objects than this behind, and a task's own functions far fewer.
MAX_UNFROZEN = 20_000
# Just under the largest size that the C library's allocator adapts to.
_RETAINED_HEAP_BYTES = 30 * 2**20


def tune_worker_memory() -> None:
    """Spare the later tasks of this Python process two costs.

    After every task, PySpark searches all that imports left for garbage, unless it is frozen. And
    freed arrays go back to the system, to be paged in anew, until a larger one has been freed.
    """
    if len(gc.get_objects()) > MAX_UNFROZEN:
        gc.collect()
        gc.freeze()
        np.empty(_RETAINED_HEAP_BYTES, np.uint8)


@lru_cache(maxsize=1)
def shipped(context: SparkContext, **functions: Callable) -> Broadcast:
    """Functions by name, as the ``value`` that tasks see, so that jobs need not carry the code."""
    return context.broadcast(PickledWithCode(functions))


class PickledWithCode:
    """Unpickles as the value, also where this package is not installed."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
