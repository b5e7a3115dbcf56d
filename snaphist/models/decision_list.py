"""A decision list classifier (Yarowsky, ACL 1994) that predicts from each row's single most reliable feature.

The model is a table of rules, fitted by aggregation and applied with a join. Unlike a weight vector,
it has no fixed size, so it scales with the vocabulary without feature hashing or broadcasting.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, sqrt, struct

from snaphist.operators.partitioning import attach
from snaphist.session import run_concurrently
from snaphist.storage.scratch import materialize

# Z-score for the Wilson lower bound, which discounts the precision of features with few examples.
_WILSON_Z_SCORE = 1.64


@dataclass(frozen=True)
class DecisionList:
    """A fitted model. `rules` has one (clue, label, reliability) row per feature; `fallback` is the most common label."""

    inputs: Sequence[str]
    clues: Column
    rules: DataFrame
    fallback: int | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        input_cols: Sequence[str],
        features: Column,
        label_col: str,
    ) -> "DecisionList":
        """Learn to predict the bigint `label_col` from `features`, a string array derived only from `input_cols`."""
        features_df = train_df.select(
            explode(features).alias("clue"), col(label_col).alias("label")
        ).dropna()
        stats_df = (
            features_df.groupBy("clue", "label")
            .count()
            .groupBy("clue")
            .agg(
                F.max(struct("count", "label")).alias("best"),
                F.sum("count").alias("total"),
            )
        )
        reliability = _wilson_lower_bound(col("best.count"), col("total"))
        rules_df = stats_df.select(
            "clue", "best.label", reliability.alias("reliability")
        )
        label_counts_df = (
            train_df.groupBy(label_col).count().orderBy(desc("count"), label_col)
        )
        materialized_rules_df, most_common = run_concurrently(
            train_df.sparkSession,
            lambda: materialize(rules_df, "rules"),
            label_counts_df.first,
        )
        return cls(
            input_cols,
            features,
            materialized_rules_df,
            most_common and most_common[label_col],
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted label. Each distinct input is scored once, so equal inputs get equal labels."""
        inputs = struct(*self.inputs).alias("_inputs")
        features_df = (
            df.select(*self.inputs)
            .distinct()
            .select(inputs, explode(self.clues).alias("clue"))
        )
        predictions_df = (
            attach(features_df, self.rules, ["clue"], "inner")
            .groupBy("_inputs")
            .agg(F.max(struct("reliability", "label")).label.alias("_label"))
        )
        labeled_df = attach(df.select("*", inputs), predictions_df, ["_inputs"])
        return labeled_df.withColumn(
            output_col, coalesce("_label", lit(self.fallback))
        ).drop("_inputs", "_label")


def _wilson_lower_bound(successes: Column, total: Column) -> Column:
    z_squared = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * sqrt(
        successes / total * (total - successes) + z_squared / 4
    )
    return (successes + z_squared / 2 - margin) / (total + z_squared)
