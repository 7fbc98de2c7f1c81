"""Entry points that take ``(spark, data_dir)`` and run a corpus operator over a full table.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.decontamination import find_leaks
from panelcast.llm.html_extraction import ExtractorLearner, extract_text
from panelcast.llm.importance import fit_importance, resample
from panelcast.llm.language_model import ClassModelLearner
from panelcast.llm.packing import chunk_documents, assign_chunks
from panelcast.llm.secret_scan import GENERIC_RULES, find_secrets
from panelcast.llm.simhash import near_duplicate_groups
from panelcast.llm.tables import labelled_sample
from panelcast.llm.token_counts import count_tokens
from panelcast.llm.tokenizer import load_tokenizer
from panelcast.llm.toxicity import THRESHOLD, LexiconLearner, score_toxicity
from panelcast.sources.tables import read_table
from panelcast.storage import Scratch

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
# Maximum number of high-quality documents used to fit the target model in quality_sample.
MAX_TARGET_ROWS = 20_000


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with matched items, spans and edit distances."""
    leaks = find_leaks(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size(F.array_distinct("leaks.item_id")).alias("n_items"),
        _format_spans(F.col("leaks"), "item_id", "start", "end", "edits").alias(
            "spans"
        ),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with one of five folds held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, n_folds=5)
    model = LexiconLearner().fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of generic-rule matches."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(
            _format_spans(filter_spans(*generic_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("secrets"), "kind", "start", "end").alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    tokenizer = load_tokenizer(spark, TOKENIZER_FILE, tokenizer_dir)
    chunks = chunk_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return assign_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and sample flag, targeting high-quality documents.

    The sampling fraction is the fraction of high-quality labels, or 1 if there are no labels.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    target = labelled_sample(
        docs, labels.filter(F.col("quality") == 1), "quality", MAX_TARGET_ROWS
    )
    sample_fraction = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    return resample(
        docs, fit_importance(target, docs), k=round(sample_fraction * docs.count())
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing menus, ads, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_text(pages, ExtractorLearner().fit(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document. Without ``cache_dir``, the cache starts empty."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        load_tokenizer(spark, TOKENIZER_FILE, tokenizer_dir),
        cache_dir or Scratch(spark, "token-cache").path,
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using a class bigram model trained with one of seven folds held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, n_folds=7)
    model = ClassModelLearner().fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the id's CRC-32, so assignments stay stable as the corpus grows."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with colons between the fields of each span."""
    texts = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(texts, ",")
