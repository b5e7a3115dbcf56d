"""Approximate and predictive queries based on sketches and ML models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from snaphist.analytics import population
from snaphist.models import missing_codes, next_change, unusual_changes
from snaphist.operators import sketches
from snaphist.operators.cleaning import IS_VALID, filter_valid
from snaphist.operators.encoding import get_valid_records
from snaphist.operators.partitioning import latest_per_key
from snaphist.operators.versions import is_open
from snaphist.plans.warehouse import Warehouse
from snaphist.queries.common import (
    read_cleaned_rows,
    company_history,
    resolve_output_location,
    publish,
    read_raw_rows,
)
from snaphist.registry import REGISTRY
from snaphist.sources.inputs import Data, as_inputs


def approx_distinct_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the distinct count of each raw column per month."""
    return sketches.approx_distinct_profile(
        read_raw_rows(spark, data), REGISTRY.raw_columns
    )


def approx_companies_in_range(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Estimate the distinct company count for every range of months from persisted monthly sketches."""
    keys = read_cleaned_rows(spark, data).withColumn(
        "cuit", when(col(IS_VALID), col("cuit"))
    )
    key_sketches = publish(
        sketches.build_key_sketches(keys, "cuit"), output, "key_summaries"
    )
    return sketches.approx_keys_in_range(key_sketches).withColumnRenamed(
        "approx_keys", "approx_companies"
    )


def approx_age_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate company age quantiles per monthly snapshot and legal form."""
    keys = [REGISTRY.key, "period"]
    lookups = as_inputs(spark, data).lookups()
    records = get_valid_records(
        read_cleaned_rows(spark, data), REGISTRY, lookups, keep=["period", "row_id"]
    )
    projected = records.select(
        *keys, "row_id", "cd_tipo_societario", "fh_contrato_social"
    )
    return population.approx_age_quantiles(latest_per_key(projected, keys, ["row_id"]))


def approx_frequent_values(spark: SparkSession, data: Data) -> DataFrame:
    """Find the frequent values of each raw column at 1% support, such as placeholder ids and dates."""
    return sketches.approx_frequent_values(
        read_raw_rows(spark, data), REGISTRY.raw_columns
    )


def approx_known_key_screen(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Identify incoming tax ids that are definitely new, using only a persisted Bloom filter of the open keys."""
    key = REGISTRY.key
    open_keys = company_history(spark, data).filter(is_open(REGISTRY)).select(key)
    bloom_filter = publish(
        sketches.build_bloom_filter(open_keys, key), output, "open_key_filter"
    )
    incoming_by_key = filter_valid(read_cleaned_rows(spark, data)).groupBy(
        col("cuit").alias(key)
    )
    return sketches.probe_bloom_filter(
        incoming_by_key.agg(F.min("period").alias("first_period")), key, bloom_filter
    )


def predict_legal_form(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Predict each company's legal form from its name and write an accuracy report under `output`."""
    predictions = missing_codes.predict_legal_form(company_history(spark, data))
    return _publish_with_accuracy(
        predictions, output, "legal_form_predictions", "cd_tipo_societario"
    )


def predict_province(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Predict the province from the locality and postal code and write an accuracy report under `output`."""
    predictions = missing_codes.predict_province(company_history(spark, data))
    return _publish_with_accuracy(
        predictions, output, "province_predictions", "cd_provincia_dom_fiscal"
    )


def predict_next_change(
    spark: SparkSession, data: Data, output: str | None = None, cutoff: int = 202103
) -> DataFrame:
    """Return each record's probability of changing within six months of `cutoff`, with the actual outcome."""
    output = resolve_output_location(spark, output)
    scores = next_change.predict_next_change(
        company_history(spark, data), REGISTRY, cutoff
    )
    scores = publish(scores, output, "change_scores")
    Warehouse(spark, output).write_report(
        "change_scores", next_change.ranking_report(scores)
    )
    return scores


def flag_unusual_changes(spark: SparkSession, data: Data) -> DataFrame:
    """Return all changes between versions, with rare change types flagged for review."""
    return unusual_changes.flag_unusual_changes(company_history(spark, data))


def _publish_with_accuracy(
    predictions: DataFrame, output: str | None, name: str, label: str
) -> DataFrame:
    spark = predictions.sparkSession
    output = resolve_output_location(spark, output)
    published = publish(predictions, output, name)
    Warehouse(spark, output).write_report(
        name, missing_codes.accuracy_report(published, label)
    )
    return published
