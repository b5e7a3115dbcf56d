"""Identify a text's language by selecting the model that compresses it best.

Spark counts byte n-grams across all labelled texts. The counts are used to build one static context tree per
language (see `context_tree`), and each full text is then scored by its code length under every tree.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, log2

from snaphist.llm.arrays import slice_batches, flatten_binary, run_starts
from snaphist.llm.context_tree import (
    MAX_ORDER,
    Level,
    compute_code_lengths,
    iter_ngrams,
    build_context_tree,
)
from snaphist.llm.expressions import text_or_empty
from snaphist.operators.partitioning import attach
from snaphist.storage.scratch import Workspace

UNDETERMINED = "und"

_SLICE_BYTES = 2**21 - 2**17
_PREDICTIONS_SCHEMA = "doc_id long, lang_pred string, score double, code_bits double"


class LanguageModel(NamedTuple):
    order: int
    trees: dict[str, list[Level]]


def train_language_model(
    labelled_docs: DataFrame, order: int = 4, max_grams: int = 2_000_000
) -> LanguageModel:
    """Train on the full `text` of every row with a non-null `lang`, using contexts of up to `order` bytes.

    `max_grams` limits the size of the model, which is broadcast. Beyond it, the n-grams that are rarest within their
    language are pruned and fall back to escape probabilities. Duplicate rows count each time; null text is ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for chunk in slice_batches(
                    [batch.filter(pc.equal(batch["lang"], lang))], "text", _SLICE_BYTES
                ):
                    for ngrams, _ in iter_ngrams(*flatten_binary(chunk["text"]), order):
                        unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(lang, len(unique_ngrams)),
                                "gram": unique_ngrams,
                                "n": counts,
                            }
                        )

    texts = labelled_docs.select(
        col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    partial_counts = texts.filter("lang IS NOT NULL").mapInArrow(
        count_ngrams, "lang string, gram long, n long"
    )
    with Workspace(labelled_docs.sparkSession) as workspace:
        counts = workspace.table(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams"
        )
        retained_counts = _prune_rare_ngrams(counts, max_grams).toArrow()
    trees = {}
    for lang in sorted(retained_counts["lang"].unique().to_pylist()):
        lang_counts = retained_counts.filter(pc.equal(retained_counts["lang"], lang))
        trees[lang] = build_context_tree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score, code_bits) for the language that encodes each full text in the fewest bits.

    `score` is that language's posterior probability under a uniform prior; ties go to the first language by
    name. Text that is null or contains no letters is labelled `und` with score 0, as is all text if the model
    is empty. Each row is classified independently, using only its text.
    """
    labels = [*model.trees, UNDETERMINED]
    order = model.order
    broadcast_trees = docs.sparkSession.sparkContext.broadcast(
        list(model.trees.values())
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            is_classifiable = batch["has_letter"].to_numpy(zero_copy_only=False) & bool(
                broadcast_trees.value
            )
            bits = _text_code_lengths(batch["text"], broadcast_trees.value, order)
            min_bits = bits.min(axis=0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(labels).take(
                        np.where(is_classifiable, bits.argmin(axis=0), len(labels) - 1)
                    ),
                    "score": is_classifiable / np.exp2(min_bits - bits).sum(axis=0),
                    "code_bits": pa.array(min_bits, mask=~is_classifiable),
                }
            )

    text = text_or_empty()
    inputs = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        text.rlike(r"\p{L}").alias("has_letter"),
    )
    return inputs.mapInArrow(predict, _PREDICTIONS_SCHEMA)


def _prune_rare_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Filter n-grams by per-language relative frequency, using the lowest power-of-two cutoff that fits `max_grams`."""
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    ranked = attach(counts, totals, ["lang"], "inner").withColumn(
        "rarity", ceil(log2(expr("total / n")))
    )
    cumulative_count, max_rarity = 0, -1
    for rarity, ngram_count in sorted(ranked.groupBy("rarity").count().collect()):
        cumulative_count += ngram_count
        if cumulative_count <= max_grams:
            max_rarity = rarity
    return ranked.filter(col("rarity") <= max_rarity).select("lang", "gram", "n")


def _text_code_lengths(
    texts: pa.Array, trees: list[list[Level]], order: int
) -> np.ndarray:
    """Return code lengths in bits, indexed by (language, text). Each distinct n-gram is scored once."""
    bits = np.zeros((max(len(trees), 1), len(texts)))
    for ngrams, text_indices in iter_ngrams(*flatten_binary(texts), order):
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams, rank = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        ngram_indices = rank[encoded.indices.to_numpy()]
        text_starts = run_starts(text_indices)
        for lang_index, tree in enumerate(trees):
            bits[lang_index, text_indices[text_starts]] += np.add.reduceat(
                compute_code_lengths(tree, unique_ngrams)[ngram_indices], text_starts
            )
    return bits
