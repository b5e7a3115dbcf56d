"""Pipeline that turns raw documents into a manifest of packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the directory of the input tables.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from snaphist.functions.columns import select_columns
from snaphist.llm.expressions import unique_column_name
from snaphist.llm.jaccard_join import jaccard_classes
from snaphist.llm.line_dedup import dedup_lines
from snaphist.llm.personal_formats import HIGH_RECALL_PII_FORMATS
from snaphist.llm.pseudonyms import pseudonymize
from snaphist.llm.quality_rules import evaluate_quality
from snaphist.llm.queries import build_packing_manifest, get_pseudonym_key, read_table
from snaphist.operators.partitioning import broadcast_if_small
from snaphist.storage.scratch import Workspace


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules. Documents with null or empty text are dropped."""
    return _restore_columns(
        evaluate_quality(_pack_extra_columns(docs)).filter("kept"), docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become blank as a result."""
    deduplicated = dedup_lines(_pack_extra_columns(docs))
    return _restore_columns(
        deduplicated.filter((col("n_removed_lines") == 0) | col("text").rlike(r"\S")),
        docs,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest id in each cluster.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8.
    Rows with no id or no words are kept.
    """
    duplicate_ids = (
        jaccard_classes(docs).filter("doc_id != component_id").select("doc_id")
    )
    duplicate_id_col = unique_column_name(docs, "copy")
    return docs.join(
        broadcast_if_small(duplicate_ids.toDF(duplicate_id_col)),
        col("doc_id") == col(duplicate_id_col),
        "left_anti",
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. All rows are kept, and null text stays null."""
    return _restore_columns(
        pseudonymize(
            _pack_extra_columns(docs), get_pseudonym_key(spark), HIGH_RECALL_PII_FORMATS
        ),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into 4,096-token sequences. Null or empty text yields only the end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", drop_junk),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("pii", hide_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result for the next stage."""
    docs = read_table(spark, sf_dir)
    previous_output = None
    with Workspace(spark) as workspace:
        for name, stage in STAGES:
            docs = workspace.table(stage(spark, docs, sf_dir), name)
            if previous_output is not None:
                workspace.discard(previous_output)
            previous_output = docs
        return workspace.keep(docs)


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a struct so that operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _restore_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of `docs`, recomputing `n_chars` (if present) from the current text."""
    unpacked = packed.select("text", "others.*")
    if "n_chars" in docs.columns:
        unpacked = unpacked.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return select_columns(unpacked, docs.columns)
