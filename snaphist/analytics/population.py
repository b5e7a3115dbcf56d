"""Company population statistics: counts, locations, ages and record change rates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    grouping_id,
    last_day,
    least,
    lit,
    percentile_approx,
    product,
    when,
    year,
)

from snaphist.functions.periods import period_bounds, period_end, period_range
from snaphist.operators.lookups import Lookups
from snaphist.operators.successions import get_code_transitions
from snaphist.operators.versions import has_valid_interval, current_versions, is_open
from snaphist.registry import REGISTRY
from snaphist.spec import FIRST_START, UNKNOWN_CODE

# Number of months packed into one bigint bitmask.
_MONTHS_PER_WORD = 60


def get_current_register(history: DataFrame, lookups: Lookups) -> DataFrame:
    """Return all open versions, adding a label column `nb_<x>` for each code column `cd_<x>`."""
    labels = {
        field.stored.replace("cd_", "nb_", 1): (field.stored, field.lookup)
        for field in REGISTRY.labels
    }
    return lookups.with_labels(current_versions(history, REGISTRY), labels)


def count_companies_by_month(
    history: DataFrame, first_period: int, last_period: int
) -> DataFrame:
    """Count companies existing at each month end, and those founded that month, by tax province and legal form.

    To avoid exploding each version into one row per month, its months are encoded as bitmasks and OR-ed
    per company. Companies with identical bitmasks are counted together before exploding into months.
    """
    group_cols = ["cd_provincia_dom_fiscal", "cd_tipo_societario"]
    start_date = lit(period_bounds(first_period)[0])
    n_months = len(period_range(first_period, last_period))
    founded_offset = _calendar_months_between(start_date, col("fh_contrato_social"))
    intervals = history.select(
        REGISTRY.key,
        *group_cols,
        founded_offset.alias("founded"),
        greatest(
            _calendar_months_between(start_date, col(REGISTRY.valid_from)),
            founded_offset,
            lit(0),
        ).alias("start"),
        least(
            _calendar_months_between(start_date, date_add(REGISTRY.valid_to, 1)),
            lit(n_months),
        ).alias("stop"),
    )
    word_offsets = (
        f"sequence(start - start % {_MONTHS_PER_WORD}, stop - 1, {_MONTHS_PER_WORD})"
    )
    intervals_by_word = intervals.filter("start < stop").withColumn(
        "base", explode(expr(word_offsets))
    )
    interval_mask = _month_bitmask("start", "stop")
    company_masks = intervals_by_word.groupBy(REGISTRY.key, *group_cols, "base").agg(
        bit_or(interval_mask).alias("present"),
        bit_or(
            interval_mask.bitwiseAND(_month_bitmask("founded", "founded + 1"))
        ).alias("new"),
    )
    mask_counts = company_masks.groupBy(*group_cols, "base", "present", "new").count()
    months = mask_counts.withColumn(
        "bit", expr(f"explode(sequence(0, {_MONTHS_PER_WORD - 1}))")
    )
    month_end = last_day(add_months(start_date, col("base") + col("bit"))).alias(
        "month_end"
    )
    return (
        months.filter("getbit(present, bit) = 1")
        .groupBy(month_end, *group_cols)
        .agg(
            F.sum("count").alias("n_companies"),
            expr("sum(count * getbit(new, bit)) AS n_founded"),
        )
    )


def compute_province_flows(history: DataFrame) -> DataFrame:
    """Count tax address moves between known provinces per year, including the net flow."""
    province_col = "cd_provincia_dom_fiscal"
    moves = get_code_transitions(
        history.filter(col(province_col) != UNKNOWN_CODE), REGISTRY, province_col
    ).selectExpr(
        REGISTRY.key,
        "year(changed_on) AS move_year",
        "old AS from_code",
        "new AS to_code",
    )
    endpoint_cols = ("from_code", "to_code")
    flows = moves.groupBy("move_year", *endpoint_cols).agg(
        count("*").alias("n_moves"), count_distinct(REGISTRY.key).alias("n_companies")
    )
    gross_moves = F.sum("n_moves").over(
        Window.partitionBy("move_year", least(*endpoint_cols), greatest(*endpoint_cols))
    )
    return flows.withColumn("net_moves", 2 * col("n_moves") - gross_moves)


def estimate_version_survival(history: DataFrame, observed_until: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of how many months a version stays current, per legal form.

    Initial versions are excluded because their true start date is unknown. Versions still valid on
    `observed_until` are right-censored: at risk until that date, but not counted as replaced.
    """
    start = col(REGISTRY.valid_from)
    end = col(REGISTRY.valid_to)
    observed = history.filter(
        (start > FIRST_START) & (start <= observed_until) & has_valid_interval(REGISTRY)
    )
    is_replaced = end < observed_until
    duration_months = _calendar_months_between(
        start, when(is_replaced, date_add(end, 1)).otherwise(observed_until)
    )
    counts = (
        observed.distinct()
        .groupBy("cd_tipo_societario", duration_months.alias("months"))
        .agg(count("*").alias("n_rows"), count_if(is_replaced).alias("n_replaced"))
    )
    legal_form_window = Window.partitionBy("cd_tipo_societario")
    n_at_risk = (
        F.sum("n_rows")
        .over(legal_form_window.orderBy(desc("months")))
        .alias("n_at_risk")
    )
    survival = product(1 - col("n_replaced") / col("n_at_risk")).over(
        legal_form_window.orderBy("months")
    )
    risk_table = counts.select("cd_tipo_societario", "months", n_at_risk, "n_replaced")
    return risk_table.withColumn("survival", survival)


def incorporation_rollup(history: DataFrame) -> DataFrame:
    """Count current companies by incorporation year, legal province and legal form, with subtotals.

    `level` is the number of columns that a row is grouped by.
    """
    rollup_cols = ["founded_year", "cd_provincia_dom_legal", "cd_tipo_societario"]
    current = history.filter(is_open(REGISTRY)).withColumn(
        "founded_year", year("fh_contrato_social")
    )
    totals = current.rollup(*rollup_cols).agg(
        (len(rollup_cols) - bit_count(grouping_id())).alias("level"),
        count_distinct(REGISTRY.key).alias("n_companies"),
    )
    return totals.select("level", *rollup_cols, "n_companies")


def approx_age_quantiles(
    snapshots: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Approximate the percentiles of company age in days at the end of each conformed period, per legal form.

    The rank error is at most 0.1% of the group size.
    """
    age_days = datediff(period_end(col("period")), "fh_contrato_social")
    age_stats = snapshots.groupBy("period", "cd_tipo_societario").agg(
        count("*").alias("n_companies"),
        percentile_approx(
            age_days, [percentile / 100 for percentile in percentiles], 1000
        ).alias("ages"),
    )
    percentile_cols = {
        f"p{percentile}_days": col("ages")[index]
        for index, percentile in enumerate(percentiles)
    }
    return age_stats.withColumns(percentile_cols).drop("ages")


def _month_bitmask(start: str, stop: str) -> Column:
    """Return a bitmask of the months in [`start`, `stop`), clipped to the word that begins at `base`."""
    low, high = (
        f"least(greatest({month} - base, 0), {_MONTHS_PER_WORD})"
        for month in (start, stop)
    )
    return expr(f"shiftleft(1L, {high}) - shiftleft(1L, {low})")


def _calendar_months_between(start: Column, end: Column) -> Column:
    """Return the difference in calendar months, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)
