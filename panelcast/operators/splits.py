"""Time-based train/test split. Apply it after building features: test rows need earlier months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT

TRAIN, TEST = "train", "test"


def split_label(cutoff: date = DEFAULT.cutoff) -> Column:
    """Label periods before the cutoff as ``train`` and all others as ``test``."""
    return F.when(F.col("period") < F.lit(cutoff), TRAIN).otherwise(TEST).alias("split")


def get_training_rows(df: DataFrame, cutoff: date = DEFAULT.cutoff) -> DataFrame:
    """Return the training set: rows with a period before the cutoff."""
    return df.filter(F.col("period") < F.lit(cutoff))


def get_holdout_rows(df: DataFrame, cutoff: date = DEFAULT.cutoff) -> DataFrame:
    """Return the test set: rows with a period on or after the cutoff."""
    return df.filter(F.col("period") >= F.lit(cutoff))
