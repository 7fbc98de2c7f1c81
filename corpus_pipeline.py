"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. Its output is written as Parquet to the
shared checkpoint directory and read back as the next stage's ``docs``. Every stage except the last
preserves its input columns, whatever their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.decontamination import drop_contaminated
from panelcast.llm.packing import pack_documents
from panelcast.llm.queries import TOKENIZER_FILE
from panelcast.llm.secret_scan import mask_secrets
from panelcast.llm.simhash import SimHashSettings, drop_near_duplicates
from panelcast.llm.tokenizer import load_tokenizer
from panelcast.llm.toxicity import LexiconLearner, drop_toxic
from panelcast.sources.tables import read_table
from panelcast.storage import Scratch, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the labels. Null or empty text has no hits."""
    return drop_toxic(
        docs, LexiconLearner().fit(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Null and empty texts form one group."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=4, max_distance=4))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets, keeping all rows. Recompute ``n_chars`` if present (null for null text)."""
    masked = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position in a 2,048-token sequence."""
    return pack_documents(docs, load_tokenizer(spark, TOKENIZER_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scans", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, discarding each checkpoint once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = Scratch(spark, name)
        with scratch_scope():
            docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs
