"""Predict how likely each company's record is to change soon, to prioritize which records to recheck."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    exp,
    lit,
    months_between,
    size,
    when,
)

from snaphist.functions.periods import add_months, period_bounds, period_start
from snaphist.operators.upkeep import rollback_history
from snaphist.spec import FIRST_START, SnapshotSpec
from snaphist.storage.scratch import materialize

_FEATURES = {
    "log_change_rate": "ln((n_changes + 0.5) / (months_known + 6))",
    "share_recent": "n_recent / (n_changes + 1)",
    "touched_this_year": "double(touched)",
}


def predict_next_change(
    history: DataFrame, spec: SnapshotSpec, cutoff: int, horizon: int = 6
) -> DataFrame:
    """Predict the probability of a change within `horizon` months for each key known at the `cutoff` period.

    Returns the probability (`score`) and the actual outcome (`changed`). To avoid data leakage, the
    logistic regression is trained only on the history rolled back to the cutoff: features are computed
    as of one horizon earlier, and labels indicate which keys changed between then and the cutoff.
    """
    training_history = rollback_history(history, spec, cutoff)
    (first_load,) = training_history.agg(F.min(spec.load_period)).first()
    base_period = add_months(first_load or cutoff, -1)
    score = _fit(
        _build_features(
            training_history, spec, base_period, add_months(cutoff, -horizon), horizon
        )
    )
    features_df = _build_features(history, spec, base_period, cutoff, horizon)
    return features_df.select(spec.key, "changed", score.alias("score"))


def ranking_report(predictions: DataFrame) -> dict[str, float | None]:
    """Return the class counts and the ROC AUC of the predictions.

    `auc` is the probability that a changed key scores higher than an unchanged one, with ties counting
    half. There is one score per distinct feature row, so the per-score counts are small enough to collect.
    """
    score_counts = predictions.groupBy("score").agg(
        count_if("changed"), count_if(~col("changed"))
    )
    n_concordant = n_changed = n_unchanged = 0
    for _, changed, unchanged in sorted(score_counts.collect()):
        n_concordant += changed * (n_unchanged + unchanged / 2)
        n_changed += changed
        n_unchanged += unchanged
    n_pairs = n_changed * n_unchanged
    return {
        "changed": n_changed,
        "unchanged": n_unchanged,
        "auc": n_concordant / n_pairs if n_pairs else None,
    }


def _build_features(
    history: DataFrame, spec: SnapshotSpec, base_period: int, cutoff: int, horizon: int
) -> DataFrame:
    """Build each key's features and its `changed` label for the `horizon` months after `cutoff`.

    Features use exactly the rows loaded by `cutoff`. They have monthly granularity, so the number of
    months covered bounds the number of distinct feature rows.
    """
    year_ago, cutoff_end, horizon_end = (
        period_bounds(add_months(cutoff, offset))[1] for offset in (-12, 0, horizon)
    )
    valid_from = col(spec.valid_from)
    load_period = coalesce(col(spec.load_period), lit(base_period))
    is_known = load_period <= cutoff
    age = months_between(period_start(lit(cutoff)), period_start(load_period)).cast(
        "int"
    )
    is_change = is_known & (valid_from > FIRST_START)
    recently_updated = (
        col(spec.last_update) > year_ago if spec.last_update else lit(False)
    )
    key_stats = (
        history.withColumn("age", age)
        .groupBy(spec.key)
        .agg(
            F.max(when(is_known, col("age"))).alias("months_known"),
            collect_set(when(is_change, col("age"))).alias("change_ages"),
            bool_or((is_known & recently_updated).eqNullSafe(True)).alias("touched"),
            bool_or((valid_from > cutoff_end) & (valid_from <= horizon_end)).alias(
                "changed"
            ),
        )
    )
    recent_changes = F.filter("change_ages", lambda months: months < horizon)
    change_counts = key_stats.filter("months_known IS NOT NULL").withColumns(
        {"n_changes": size("change_ages"), "n_recent": size(recent_changes)}
    )
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURES.items())
    return change_counts.selectExpr(spec.key, "changed", *feature_exprs)


def _fit(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Identical examples are first aggregated into a bounded number of weighted rows. Sorting these
    makes the fit bit-for-bit reproducible regardless of how the history is partitioned.
    """
    columns = [*_FEATURES, "changed"]
    weighted_df = (
        training_df.groupBy(*columns)
        .count()
        .repartition(1)
        .sortWithinPartitions(*columns)
    )
    weighted_df = materialize(
        weighted_df.withColumn("label", col("changed").cast("double")), "examples"
    )
    classes = [
        changed for (changed,) in weighted_df.select("changed").distinct().collect()
    ]
    if len(classes) < 2:
        return lit(float(classes[0]) if classes else 0.5)
    assembled_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(weighted_df)
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        assembled_df
    )
    terms = (
        float(weight) * col(name) for name, weight in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
