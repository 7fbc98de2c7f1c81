"""Test helpers for overriding Spark config, injecting commit failures and measuring reads."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from panelcast.storage import store


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_at_commit(number: int, *, just_after: bool = False) -> Iterator[None]:
    """Inject a failure at the n-th commit and assert that the block raises it.

    The failure occurs after all of that commit's data files have been written.
    """
    original_create_file = store.create_file
    commit_counter = count(1)

    def create_file_or_fail(*args: object) -> None:
        should_fail = next(commit_counter) == number
        if just_after or not should_fail:
            original_create_file(*args)
        if should_fail:
            raise OSError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(store, "create_file", create_file_or_fail)
        yield


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and count the rows its jobs read from files, including scratch tables."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )
