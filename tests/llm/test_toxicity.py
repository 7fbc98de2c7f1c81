"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic."""

import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.llm.lexicon import TermMatcher
from panelcast.llm.queries import toxicity_scores
from panelcast.llm.toxicity import (
    LexiconLearner,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from panelcast.session import create_local_df
from panelcast.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose

TERMS = ["loser", "stupid*", "trash", "shut up"]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


def score_texts(spark, model, texts):
    rows = score_toxicity(documents(spark, enumerate(texts)), model).collect()
    return [row.score for row in sorted(rows)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You LOSER!", ["loser"]),
        ("l0s3r, 1o$er and loser$$$", ["loser"] * 3),
        ("lоsеr ｌｏｓｅｒ 𝐥𝐨𝐬𝐞𝐫 lo\u200bse\u0336r", ["loser"] * 4),
        ("$tupidity tr@sh", ["stupid*", "trash"]),
        ("stüpid ʟᴏsᴇʀ løser lоsёr", ["stupid*", "loser", "loser", "loser"]),
        ("trásh cán", []),
        ("shut,\n up", ["shut up"]),
        ("closer losers trashy shut", []),
        ("a TR4SH can of trash", ["trash"]),
        ("take out the trash bags", []),
        ("", []),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(text, expected):
    matcher = TermMatcher(TERMS, ["trash can", "take out the trash", "trash bag*", ""])
    matches = matcher.find(pa.array(["shut", text, "up can"]))
    assert [TERMS[term] for term in matches.term] == expected
    assert set(matches.text) <= {1}


def test_accented_terms_match_only_unicode_equivalent_spellings():
    matches = TermMatcher(["pâté", "한"]).find(
        pa.array(["pâté", "pa\u0302te\u0301", "pate", "할"])
    )
    assert matches.text.tolist() == [0, 1]


def test_normalization_handles_first_two_unicode_planes():
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000)]))
    assert TermMatcher(TERMS).find(pa.array([f"{characters} loser"])).term.tolist() == [
        0
    ]


def test_scores_increase_with_term_weight_and_decrease_with_text_length(spark):
    model = ToxicityModel({"loser": 1.0, "los*": 0.5, "trash": 0.3})
    short, long = prose(1, 20), prose(1, 5000)
    texts = [
        short,
        f"{long} loser",
        f"{short} trash",
        f"{short} lost",
        f"{short} loser",
    ]
    scores = score_texts(spark, model, texts)
    assert scores == sorted(set(scores)) and scores[1] < 0.5 < scores[-1]
    assert score_texts(spark, ToxicityModel({"loser": 1.0}), texts[-1:]) == scores[-1:]


def test_learned_lexicon_excludes_benign_words_from_duplicated_toxic_text(spark):
    rng = random.Random(1)
    insults = ["grobnak", "grobnux", "grobnet", "fyxel", "drazzo"]
    texts = [prose(seed, 60) for seed in range(300)]
    texts += [
        " ".join([prose(seed, 60), *rng.choices(insults, k=2)])
        for seed in range(300, 360)
    ]
    texts += [
        f"{' '.join(f'{letter}quill' for letter in 'abcdefghjkmnop')} fyxel grobnak"
    ] * 8
    labels_df = labels(
        spark, ((doc_id, int(doc_id >= 300)) for doc_id in range(len(texts)))
    )
    model = LexiconLearner().fit(documents(spark, enumerate(texts)), labels_df)
    unseen = ["gr0bnoz GROBNIM", "drazzo fyxel", "kquill mquill", ""]
    scores = score_texts(
        spark, model, [f"{prose(999, 60)} {words}" for words in unseen]
    )
    assert [score >= 0.5 for score in scores] == [True, True, False, False]


def test_fit_handles_edge_cases_and_counts_duplicate_texts_once(spark, odd_docs):
    extra_docs = documents(
        spark, ((doc_id, f"one {'q' * doc_id}") for doc_id in range(20, 30))
    )
    toxic_ids = [7, 7, 8, 1, None, *range(20, 30)]
    labels_df = labels(
        spark, [(2, 0), (4, None), *((doc_id, 1) for doc_id in toxic_ids)]
    )
    model = LexiconLearner().fit(
        odd_docs.unionByName(extra_docs, allowMissingColumns=True), labels_df
    )
    actual = score_toxicity(odd_docs, model).collect()
    assert sort_rows(row[:1] for row in actual) == sort_rows(
        row[:1] for row in EDGE_CASE_ROWS
    )
    scores = dict(actual)
    assert 0 < scores[1] == scores[2] == scores[3] == scores[7] < 0.5 < scores[4] <= 1


def test_drop_toxic_preserves_columns_and_drops_scores_at_threshold(odd_docs):
    filtered_df = drop_toxic(odd_docs, ToxicityModel({"one": 1.0}))
    assert (filtered_df.columns, filtered_df.count()) == (
        odd_docs.columns,
        len(EDGE_CASE_ROWS) - 1,
    )
    assert drop_toxic(odd_docs, ToxicityModel({}, curve=(0.0, 1.0, 1.0))).count() == 0


def test_model_fitted_without_labels_drops_no_rows(spark, odd_docs, no_docs):
    model = LexiconLearner().fit(no_docs, labels(spark, []))
    assert drop_toxic(odd_docs, model).count() == len(EDGE_CASE_ROWS)
    assert score_toxicity(no_docs, model).collect() == []


def test_query_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels_df = read_table(spark, medium_dir, "labels")
    scored = toxicity_scores(spark, medium_dir).toPandas().sort_values("doc_id")
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(labels_df.toPandas())
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.8
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02

    is_held_out = F.col("doc_id").isin(held_out.doc_id.tolist())
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    rescored = toxicity_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    assert rescored.score.tolist() == scored.score.tolist()
