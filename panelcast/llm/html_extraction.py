"""Main-text extraction from web pages using boosted trees over DOM nodes.

The model predicts whether each node's subtree contains main text. Decoding then selects the
highest-scoring set of nodes in which every selected node's parent is also selected. As a result, a
long user comment is dropped with its section, while a wrapper around the article is retained.

Parsing and scoring run map-side and require no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import content, make_text_udf, slice_batches
from panelcast.llm.dom import BOILERPLATE_BITS, Node, parse
from panelcast.llm.dom_features import node_features
from panelcast.llm.page_layouts import annotated_page
from panelcast.models.boosted_model import BoostedModel
from panelcast.models.boosting import Boosting
from panelcast.models.trees import BoostingSettings
from panelcast.storage import staged

FEATURES = tuple(node_features([parse("")]))


def extract_text(pages: DataFrame, model: BoostedModel) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    Null ids, null URLs and duplicate rows are preserved. Other columns are ignored.
    """
    return pages.select("page_id", "url", main_text("html", model).alias("text"))


def main_text(html: Column | str, model: BoostedModel) -> Column:
    """Return a page's main-text blocks in document order, one per line.

    The result is empty if the input is null or no block is selected. Character references are
    decoded, and whitespace within a block is collapsed to a single space. A ``br`` ends a block.
    Nodes exactly on the decision boundary are dropped.
    """

    def extract_batch(html_batch: pa.Array) -> list[str]:
        pages = [parse(source) for source in html_batch.to_pylist()]
        features = node_features(pages)
        matrix = np.column_stack([features[name] for name in model.features]).astype(
            float
        )
        margins = iter((model.predict(matrix) - 0.5).tolist())
        texts = []
        for nodes in pages:
            mask = decode(nodes, list(islice(margins, len(nodes))))
            texts.append(
                "\n".join(n.text for n, keep in zip(nodes, mask) if keep and n.text)
            )
        return texts

    return make_text_udf(extract_batch, "string")(html)


def decode(nodes: Sequence[Node], margins: Sequence[float]) -> list[bool]:
    """Return the node selection mask that maximizes the total margin.

    A node can be selected only if its parent is. The root is always selected.
    """
    subtree_scores = list(margins)
    for index in range(len(nodes) - 1, 0, -1):
        if subtree_scores[index] > 0:
            subtree_scores[nodes[index].parent] += subtree_scores[index]
    is_selected = [True]
    for node, score in zip(nodes[1:], subtree_scores[1:]):
        is_selected.append(score > 0 and is_selected[node.parent])
    return is_selected


@dataclass(frozen=True)
class ExtractorLearner:
    """Trains the extraction model on a sample of crawled pages plus synthetic layouts.

    Labels for a sampled page come from its annotations (see :mod:`.dom`), falling back to its
    ``article`` element if it has exactly one. All other pages are excluded from training.

    Attributes:
        max_pages: Maximum number of crawled pages to sample.
        n_layouts: Number of synthetic pages to generate with :mod:`.page_layouts`.
    """

    max_pages: int = 200
    n_layouts: int = 800
    settings: BoostingSettings = BoostingSettings(
        n_trees=40, max_depth=6, learning_rate=0.2
    )

    def __post_init__(self) -> None:
        if self.n_layouts < 1:
            raise ValueError(
                "n_layouts must be positive, so that there is always something to fit"
            )

    def fit(self, pages: DataFrame) -> BoostedModel:
        """Fit a model that can be saved with ``save_boosted``.

        If ``pages`` is empty, only the synthetic layouts are used.
        """
        key = F.xxhash64("page_id", "url").alias("key")
        keys_df = pages.select(key).orderBy("key").limit(self.max_pages)
        sample = pages.select(key, content("html").alias("text")).join(
            F.broadcast(keys_df), "key"
        )
        generate_page = F.arrow_udf(
            lambda seeds: pa.array(map(annotated_page, seeds.to_pylist()), pa.string()),
            "string",
        )
        seeds = pages.sparkSession.range(
            self.n_layouts, numPartitions=1 + self.n_layouts // 250
        )
        layouts = seeds.select(
            F.col("id").alias("key"), generate_page("id").alias("text")
        )
        sources = sample.groupBy("key").agg(F.min("text").alias("text")).union(layouts)

        columns = ", ".join(f"{name} double" for name in ("is_main", *FEATURES))
        labelled = sources.mapInArrow(
            _extract_labelled_nodes, f"key long, node long, {columns}"
        )
        booster = Boosting(
            FEATURES, ("key", "node"), self.settings, max_bins=32, target="is_main"
        )
        with staged(labelled, "page-nodes") as nodes:
            return booster.fit(nodes)


def _extract_labelled_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        parsed = zip(batch["key"].to_pylist(), map(parse, batch["text"].to_pylist()))
        labelled = [
            (key, nodes, labels)
            for key, nodes in parsed
            if (labels := _infer_labels(nodes))
        ]
        if labelled:
            keys, pages, labels = zip(*labelled)
            columns = {"is_main": np.concatenate(labels), **node_features(pages)}
            yield pa.record_batch(
                {
                    "key": np.repeat(keys, [len(nodes) for nodes in pages]),
                    "node": np.concatenate([np.arange(len(nodes)) for nodes in pages]),
                    **{name: values.astype(float) for name, values in columns.items()},
                }
            )


def _infer_labels(nodes: Sequence[Node]) -> list[bool] | None:
    """Return whether each node's subtree contains main text, or None if the markup is ambiguous."""
    if any(node.is_main is not None for node in nodes):
        labels = [bool(node.text and node.is_main) for node in nodes]
    elif sum(node.tag == "article" for node in nodes) == 1:
        in_article = [False]
        for node in nodes[1:]:
            is_content = in_article[node.parent] and not node.hints & BOILERPLATE_BITS
            in_article.append(is_content or node.tag == "article")
        labels = [
            inside and len(n.text) > 2 * n.n_link_chars
            for n, inside in zip(nodes, in_article)
        ]
    else:
        return None
    for index in range(len(nodes) - 1, 0, -1):
        labels[nodes[index].parent] |= labels[index]
    return labels
