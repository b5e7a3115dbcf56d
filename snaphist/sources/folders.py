"""Read folders of raw files as DataFrames with one row per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

from snaphist.operators.partitioning import with_global_row_number

# Spark limits a single value to 2 GiB. Files above this threshold are referenced by location instead.
MAX_CONTENT_BYTES = 2**30


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder as (file_id, file_name, landed_at, content). Each file must be under 2 GiB.

    Load jobs don't have this limit because they use `landing.scan_csv_folder`.
    """
    return _read_files_with_content(spark, folder, "*")


def downloaded_archives(
    spark: SparkSession, folder: str, largest_content: int = MAX_CONTENT_BYTES
) -> DataFrame:
    """Read ZIP files as (archive_id, url, fetched_at, content, location), using the file name as the URL.

    Large archives have null content and a `location`, which the extraction task opens directly.
    """
    archives_df = _read_files_with_content(spark, folder, "*.zip", largest_content)
    return archives_df.toDF("archive_id", "url", "fetched_at", "content", "location")


def fetched_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved copies of the download page as (page_id, url, fetched_at, html)."""
    pages_df = _read_files_with_content(spark, folder, "*.{htm,html}").toDF(
        "page_id", "url", "fetched_at", "html"
    )
    return pages_df.withColumn("html", make_valid_utf8(col("html").cast("string")))


def json_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of run logs as (log_name, body)."""
    logs_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    return logs_df.selectExpr("_metadata.file_name AS log_name", "value AS body")


def list_files_with_ids(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """List a folder's files as (path, landed_at, file_id, file_name), with IDs in arrival order.

    Spark lists empty files but returns no rows for them. They indicate failed deliveries and must be
    included, so the rows come from Spark's file listing. Their `landed_at` is null.
    """
    scan_df = _read_binary_files(spark, folder, pattern)
    paths_df = _get_input_files(scan_df).select(uri_to_path("value"))
    mtimes_df = scan_df.select(
        uri_to_path("_metadata.file_path"), col("modificationTime").alias("landed_at")
    )
    numbered_df = with_global_row_number(
        paths_df.join(mtimes_df, "path", "left"), ["landed_at", "path"], "file_id"
    )
    return numbered_df.withColumn("file_name", _basename("path"))


def uri_to_path(uri_col: str) -> Column:
    """Normalize a column of file URIs to a decoded `path`, since Spark formats URIs inconsistently."""
    path = regexp_replace(uri_col, r"\A[^:/]+:(?://[^/]*)?", "")
    return url_decode(replace(path, lit("+"), lit("%2B"))).alias("path")


def _read_files_with_content(
    spark: SparkSession, folder: str, pattern: str, largest_content: int | None = None
) -> DataFrame:
    listing_df = list_files_with_ids(spark, folder, pattern)
    scan_df = _read_binary_files(spark, folder, pattern)
    path = uri_to_path("_metadata.file_path")
    if largest_content is None:
        contents_df = scan_df.select(path, "content")
    else:
        is_large = col("length") > largest_content
        large_df = scan_df.filter(is_large).select(
            path, col("_metadata.file_path").alias("location")
        )
        contents_df = (
            scan_df.filter(~is_large)
            .select(path, "content")
            .unionByName(large_df, allowMissingColumns=True)
        )
    # Derive the file name from the scan so that filters on it prune files before they are opened.
    non_empty_df = contents_df.withColumn("file_name", _basename("path")).join(
        listing_df.drop("file_name"), "path"
    )
    empty_files_df = listing_df.filter("landed_at IS NULL").withColumn(
        "content", lit(b"")
    )
    files_df = non_empty_df.unionByName(empty_files_df, allowMissingColumns=True)
    return files_df.select(
        "file_id", "file_name", "landed_at", *contents_df.columns[1:]
    )


def _get_input_files(scan_df: DataFrame) -> DataFrame:
    """Return a scan's input file URIs as a DataFrame without transferring them to Python."""
    spark = scan_df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )


def _basename(path_col: str) -> Column:
    return substring_index(path_col, "/", -1)


def _read_binary_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
