"""Queries that run each operator with production parameters, given a Spark session and a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from snaphist.llm.byte_bpe import ByteBpe
from snaphist.llm.embedding_dedup import embedding_classes
from snaphist.llm.jaccard_join import jaccard_classes
from snaphist.llm.language_id import identify_languages, train_language_model
from snaphist.llm.license_templates import NAME_PHRASES
from snaphist.llm.licenses import scan_licenses
from snaphist.llm.line_dedup import dedup_lines
from snaphist.llm.packing import chunk_documents, pack_sequences
from snaphist.llm.personal_formats import HIGH_RECALL_PII_FORMATS
from snaphist.llm.pseudonyms import pseudonymize
from snaphist.llm.quality_rules import evaluate_quality
from snaphist.llm.suffix_dedup import remove_repeats
from snaphist.llm.tokenizing import resolve_tokenizer_path
from snaphist.operators.partitioning import repartition_if_needed
from snaphist.storage import files

logger = logging.getLogger(__name__)

PSEUDONYM_KEY_SETTING = "spark.snaphist.pseudonyms.secret"

# For demos only: this key is public, so anyone can reverse the pseudonyms generated with it.
_DEMO_KEY = "snaphist trial key"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return repartition_if_needed(
        spark.read.parquet(files.join(data_dir, f"{name}.parquet"))
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    logger.warning(
        "%s isn't set, so anyone can reverse the pseudonyms", PSEUDONYM_KEY_SETTING
    )
    return _DEMO_KEY


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses, reporting explicit mentions of MIT, Apache or the GPL separately."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    mentions = F.filter(
        "licenses",
        lambda match: match["template"].isin([phrase.name for phrase in NAME_PHRASES]),
    )
    return scan_licenses(read_table(spark, data_dir), keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text, and report the number and kinds of values replaced.

    16-digit numbers are treated as PII even if they fail the card checksum.
    """
    return pseudonymize(
        read_table(spark, data_dir), get_pseudonym_key(spark), HIGH_RECALL_PII_FORMATS
    ).select(
        "doc_id",
        "text",
        size("pii_kinds").cast("long").alias("n_replaced"),
        array_join(sort_array(array_distinct("pii_kinds")), ",").alias("kinds"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter results per document. `base_failed` flags too-short or repetitive ones."""
    return evaluate_quality(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the training sequences, with a checksum in place of its token ids."""
    chunks_df = chunk_documents(docs, resolve_tokenizer_path("word_bpe_49k.json"))
    return pack_sequences(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the manifest."""
    return build_packing_manifest(read_table(spark, data_dir))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of three-word shingles, with a threshold of 0.9."""
    return jaccard_classes(read_table(spark, data_dir), width=3, threshold=0.9)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 100-byte substrings, and return each document's removal counts and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir), length=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity, with a threshold of 0.9."""
    return embedding_classes(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each text, and report how many lines were removed."""
    return dedup_lines(read_table(spark, data_dir)).select(
        "doc_id", "text", "n_removed_lines"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    codec = ByteBpe(spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    return codec.round_trip(read_table(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. `held_out` flags the 20% of documents excluded from training."""
    docs = read_table(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )
