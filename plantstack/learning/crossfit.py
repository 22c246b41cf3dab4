"""Out-of-fold prediction from token features using Spark MLlib.

Inputs need three columns: `tokens`, an array of strings; `label`, null where unknown; and `group`, a hash that keeps
related rows in the same fold. Each row is scored by a model trained without any labels from its group, so errors on
labelled rows are held-out errors. All tokens and labels are used.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    lit,
)

from plantstack.functions.columns import typed_literal
from plantstack.operators.lookups import join_lookup
from plantstack.session import run_concurrently
from plantstack.sources.scratch import materialize, materialize_with_stats

N_FOLDS = 3

# Weight budget for the classifier. It has one weight per hash bucket and label, so this limits the number of buckets.
MAX_CLASSIFIER_WEIGHTS = 2**20
MAX_BUCKETS = 2**16
SMOOTHING = 0.1

# The regression fits this many of the most frequent tokens jointly and estimates other token weights independently.
MAX_JOINT_FIT_TOKENS = 300

# Pseudo-count that shrinks weights towards zero. It limits overfitting on rare tokens and matters less as data grows.
REGULARIZATION_ROWS = 5

# A Predictor adds a `prediction` column. A Learner fits a Predictor, or returns None if the training set is empty.
Predictor = Callable[[DataFrame], DataFrame]
Learner = Callable[[DataFrame], Predictor | None]


def _cross_fit(
    df: DataFrame, learner: Learner, output_types: dict[str, str]
) -> DataFrame:
    """Score each fold with a model trained on the others. `output_types` maps the predictor's columns to types."""
    examples = df.filter("label IS NOT NULL")

    def predict_fold(held_out: Column, allow_split: bool = True) -> DataFrame:
        predictor = learner(examples.filter(~held_out))
        if predictor is not None:
            return predictor(df.filter(held_out)).select(*df.columns, *output_types)
        # All labelled rows are in this fold. Split it by group, which still allows training if there are at least two.
        first_group = (
            examples.select(F.min("group")).first()[0] if allow_split else None
        )
        if first_group is None:
            return df.filter(held_out).withColumns(
                {name: lit(None).cast(t) for name, t in output_types.items()}
            )
        in_first_group = col("group") == first_group
        return predict_fold(held_out & in_first_group, False).union(
            predict_fold(held_out & ~in_first_group, False)
        )

    folds = [expr(f"pmod(group, {N_FOLDS}) = {fold}") for fold in range(N_FOLDS)]
    predictions = run_concurrently(
        df.sparkSession, [partial(predict_fold, fold) for fold in folds]
    )
    return reduce(DataFrame.union, predictions).drop("tokens", "features", "group")


def _distinct_labels(df: DataFrame) -> list[str]:
    return sorted(
        label for (label,) in df.select("label").dropna().distinct().collect()
    )


def _fit_naive_bayes(examples: DataFrame) -> Predictor | None:
    labels = _distinct_labels(examples)
    if not labels:
        return None
    classes = typed_literal(labels, "array<string>")
    indexed_df = examples.withColumn("label", array_position(classes, col("label")) - 1)
    model = NaiveBayes(smoothing=SMOOTHING).fit(indexed_df)
    output_columns = {
        "prediction": get(classes, col("prediction").cast("int")),
        "confidence": array_max(vector_to_array(col("probability"))),
    }
    return lambda df: model.transform(df).withColumns(output_columns)


def _fit_ridge_regression(examples: DataFrame) -> Predictor | None:
    """Fit ridge regression on frequent tokens, then a lookup table of each rare token's mean share of the residual."""
    n_examples = examples.count()
    if n_examples == 0:
        return None
    model = LinearRegression(
        solver="normal",
        regParam=REGULARIZATION_ROWS / n_examples,
        standardization=False,
    ).fit(examples)
    # Store weights as whole millionths so their sums don't depend on row order.
    residual_expr = "rint(1e6 * (label - prediction) / size(tokens)) AS share"
    residuals_df = (
        model.transform(examples)
        .filter("size(tokens) > 0")
        .selectExpr("explode(tokens) AS token", residual_expr)
    )
    weight = expr(f"rint(sum(share) / (count(*) + {REGULARIZATION_ROWS})) AS weight")
    weights = materialize_with_stats(
        residuals_df.groupBy("token").agg(weight, count("*").alias("n_rows"))
    )

    def predict(df: DataFrame) -> DataFrame:
        token_weights_df = join_lookup(
            df.selectExpr("row_id", "explode(tokens) AS token"),
            weights,
            ["token"],
            "n_rows",
        )
        corrections_df = token_weights_df.groupBy("row_id").agg(
            expr("sum(weight) / 1e6 AS correction")
        )
        scored_df = model.transform(df).join(corrections_df, "row_id", "left")
        return scored_df.withColumn(
            "prediction", expr("prediction + coalesce(correction, 0)")
        )

    return predict


def classify(df: DataFrame) -> DataFrame:
    """Add a string label `prediction` and its `confidence`. Both are null only if there is no training data."""
    df = materialize(df)
    n_buckets = min(
        MAX_BUCKETS,
        math.ceil(MAX_CLASSIFIER_WEIGHTS / max(len(_distinct_labels(df)), 1)),
    )
    features_df = HashingTF(
        numFeatures=n_buckets, inputCol="tokens", outputCol="features"
    ).transform(df)
    return _cross_fit(
        features_df, _fit_naive_bayes, {"prediction": "string", "confidence": "double"}
    )


def regress(df: DataFrame) -> DataFrame:
    """Add a numeric `prediction`, which is null only if there is no training data. Requires a unique `row_id`."""
    df = materialize(df)
    token_counts_df = (
        df.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    vocabulary = [
        row.token
        for row in token_counts_df.orderBy(desc("count"), "token").take(
            MAX_JOINT_FIT_TOKENS
        )
    ] or [""]
    features_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "tokens", "features", binary=True
    ).transform(df)
    features_df = features_df.withColumn(
        "tokens", F.filter("tokens", lambda token: ~token.isin(vocabulary))
    )
    return _cross_fit(features_df, _fit_ridge_regression, {"prediction": "double"})


def accuracy(
    predictions_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with the labelled row count, the accuracy and the majority-class baseline accuracy."""
    label_counts_df = (
        predictions_df.filter(isnotnull(label_col))
        .groupBy(label_col)
        .agg(
            expr("count(*) AS n"),
            expr(f"count_if({label_col} = {prediction_col}) AS n_right"),
        )
    )
    return label_counts_df.selectExpr(
        "coalesce(sum(n), 0) AS n_examples",
        "sum(n_right) / sum(n) AS accuracy",
        "max(n) / sum(n) AS baseline_accuracy",
    )
