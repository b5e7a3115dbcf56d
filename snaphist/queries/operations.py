"""Operational queries over the loader's run logs and audit trail."""

from pyspark.sql import DataFrame, SparkSession

from snaphist.operators import audit
from snaphist.operators.partitioning import repartition_if_needed
from snaphist.queries.common import company_history, publish
from snaphist.registry import REGISTRY
from snaphist.sources import run_logs
from snaphist.sources.inputs import RUN_LOGS, STEP_LOGS, Data, as_inputs


def last_watermark(spark: SparkSession, data: Data) -> DataFrame:
    """Return the last loaded period from the latest usable run log, and the next period to load."""
    return run_logs.last_watermark(_read_run_logs(spark, data))


def parse_run_logs(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Parse the nested run logs and publish them as a typed table with one row per run."""
    return publish(run_logs.parse_run_logs(_read_run_logs(spark, data)), output, "runs")


def logged_unknown_labels(spark: SparkSession, data: Data) -> DataFrame:
    """List the unknown labels logged by past runs that are still missing from the lookups."""
    return run_logs.find_logged_unknown_labels(
        _read_run_logs(spark, data), REGISTRY, as_inputs(spark, data).lookups()
    )


def watermark_chain_breaks(spark: SparkSession, data: Data) -> DataFrame:
    """Find runs that did not start from the previous run's watermark, a sign of skipped or reloaded months."""
    return run_logs.find_watermark_chain_breaks(_read_run_logs(spark, data))


def step_statistics(spark: SparkSession, data: Data) -> DataFrame:
    """Compute failure and duration statistics for past loads, per month and step."""
    return audit.compute_step_statistics(as_inputs(spark, data).read(STEP_LOGS))


def load_reconciliation(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile each load's logged row counts with the history to detect lost or duplicate writes."""
    steps = as_inputs(spark, data).read(STEP_LOGS)
    return audit.load_reconciliation(steps, company_history(spark, data), REGISTRY)


def _read_run_logs(spark: SparkSession, data: Data) -> DataFrame:
    return repartition_if_needed(as_inputs(spark, data).read(RUN_LOGS), "log_name")
