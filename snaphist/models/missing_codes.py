"""Predict codes that are recorded as unknown in the history table.

Among companies with a known code, those incorporated before TEST_START_DATE are the training set, the rest the test set.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count_if,
    floor,
    get,
    lit,
    size,
    when,
)

from snaphist.functions.columns import let
from snaphist.functions.text import fold_text
from snaphist.models.decision_list import DecisionList
from snaphist.operators.versions import is_open
from snaphist.registry import REGISTRY
from snaphist.spec import UNKNOWN_CODE

TEST_START_DATE = date(2019, 1, 1)


def predict_legal_form(
    history_df: DataFrame, test_start_date: date = TEST_START_DATE
) -> DataFrame:
    """Predict each current company's legal form from the first word and last few words of its name."""
    name_col = "nb_razon_social"
    label_col = "cd_tipo_societario"
    current_df = history_df.filter(is_open(REGISTRY)).select(
        "nu_cuit", name_col, "fh_contrato_social", label_col
    )

    def extract_name_features(words: Column) -> Column:
        suffix_features = [
            when(
                size(words) > count,
                _format_feature("last", array_join(F.slice(words, -count, count), " ")),
            )
            for count in (1, 2, 3)
        ]
        return array(_format_feature("first", get(words, 0)), *suffix_features)

    features = let(F.split(fold_text(col(name_col)), " "), extract_name_features)
    return _fit_predict(
        current_df.distinct(), [name_col], features, label_col, test_start_date
    )


def predict_province(
    history_df: DataFrame, test_start_date: date = TEST_START_DATE
) -> DataFrame:
    """Predict each current row's tax province from its locality and postal code.

    Nearby postal codes fall in the same province, which helps the model generalize to unseen codes.
    """
    input_cols = ["nb_localidad_dom_fiscal", "cd_postal_dom_fiscal"]
    label_col = "cd_provincia_dom_fiscal"
    current_df = history_df.filter(is_open(REGISTRY)).select(
        "nu_cuit", *input_cols, label_col, "fh_contrato_social"
    )
    locality = when(col(input_cols[0]) != "", col(input_cols[0]))
    postal_code = col(input_cols[1])
    features = array(
        _format_feature("both", concat(postal_code.cast("string"), lit(" "), locality)),
        _format_feature("locality", fold_text(locality)),
        *(
            _format_feature(f"code/{width}", floor(postal_code / width).cast("string"))
            for width in (1, 10, 100, 1000)
        ),
    )
    return _fit_predict(
        current_df, input_cols, features, label_col, test_start_date
    ).drop("fh_contrato_social")


def accuracy_report(
    predictions_df: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Return the test set's row count, accuracy and majority-class baseline."""
    per_code_df = (
        predictions_df.filter("split = 'test'")
        .groupBy(label_col)
        .agg(
            F.count("*").alias("n"),
            count_if(col(label_col) == col("predicted_code")).alias("hits"),
        )
    )
    metrics_df = per_code_df.selectExpr(
        "coalesce(sum(n), 0) AS test_rows",
        "sum(hits) / sum(n) AS accuracy",
        "max(n) / sum(n) AS baseline",
    )
    return metrics_df.first().asDict()


def _format_feature(kind: str, value: Column) -> Column:
    return concat(lit(f"{kind}:"), value)


def _fit_predict(
    df: DataFrame,
    input_cols: Sequence[str],
    features: Column,
    label_col: str,
    test_start_date: date,
) -> DataFrame:
    split = (
        when(col(label_col) == UNKNOWN_CODE, "unknown")
        .when(col("fh_contrato_social") < test_start_date, "train")
        .otherwise("test")
    )
    df = df.withColumn("split", split)
    model = DecisionList.fit(
        df.filter("split = 'train'"), input_cols, features, label_col
    )
    return model.predict(df, "predicted_code")
