"""Predict a plant's fuel, capacity or hydro type from its other fields.

Listings with the same `plant_url` are held out together to prevent label leakage from duplicate listings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    lit,
    percentile_approx,
)

from plantstack.functions.fuel import UNKNOWN_HYDRO, primary_tag
from plantstack.functions.text import fold, words
from plantstack.learning import crossfit
from plantstack.operators.merit import classify_plants


def _feature_tokens(*extra_fields: str) -> Column:
    """Build feature tokens: the words in the name, plus one token each for area, operator and any extra fields."""
    field_exprs = {
        "area": col("area"),
        "operator": fold("operator"),
        "source": primary_tag("source"),
        "method": primary_tag("method"),
        "output_mw": expr("string(floor(log2(output_mw)))"),
    }
    field_tokens = array(
        *(
            concat(lit(f"{field}="), field_exprs[field])
            for field in ("area", "operator", *extra_fields)
        )
    )
    return concat(array_compact(field_tokens), words(coalesce("name", lit("")))).alias(
        "tokens"
    )


def _fold_group_key() -> Column:
    return expr("xxhash64(coalesce(plant_url, string(row_id))) AS group")


def predict_fuel(plants: DataFrame) -> DataFrame:
    """Return each plant's `known_fuel`, if any, and a `predicted_fuel` based on its other fields."""
    label = expr("IF(clean_source IN ('', 'nan'), NULL, clean_source) AS label")
    features_df = classify_plants(plants).select(
        "row_id", label, _fold_group_key(), _feature_tokens("method", "output_mw")
    )
    return crossfit.classify(features_df).selectExpr(
        "row_id", "label AS known_fuel", "prediction AS predicted_fuel"
    )


def fuel_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Compare the held-out accuracy of `predict_fuel` with the majority-class baseline."""
    return crossfit.accuracy(predictions_df, "known_fuel", "predicted_fuel")


def predict_hydro_type(plants: DataFrame) -> DataFrame:
    """Return each hydro plant's method-derived `hydro_type` and a `predicted_type` based on its other fields."""
    label = expr(f"nullif(hydro_type, '{UNKNOWN_HYDRO}') AS label")
    hydro_df = classify_plants(plants).filter("clean_source = 'hydro'")
    features_df = hydro_df.select(
        "row_id", "hydro_type", label, _fold_group_key(), _feature_tokens("output_mw")
    )
    return crossfit.classify(features_df).selectExpr(
        "row_id", "hydro_type", "prediction AS predicted_type"
    )


def hydro_type_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Compare the held-out accuracy of `predict_hydro_type` with the majority-class baseline."""
    return crossfit.accuracy(
        predictions_df.filter(f"hydro_type != '{UNKNOWN_HYDRO}'"),
        "hydro_type",
        "predicted_type",
    )


def predict_capacity(plants: DataFrame) -> DataFrame:
    """Return each plant's `output_mw` and `predicted_mw`. Fit in log space, as capacities span orders of magnitude."""
    # Multiples of 1/64 sum exactly as doubles, so the fit does not depend on row order.
    label = expr("rint(64 * ln(output_mw)) / 64 AS label")
    features_df = plants.select(
        "row_id",
        "output_mw",
        label,
        _fold_group_key(),
        _feature_tokens("source", "method"),
    )
    predicted_mw = "IF(prediction IS NULL, NULL, exp(least(greatest(prediction, -700), 700))) AS predicted_mw"
    return crossfit.regress(features_df).selectExpr("row_id", "output_mw", predicted_mw)


def capacity_error(predictions_df: DataFrame) -> DataFrame:
    """Compare the held-out mean absolute log error of `predict_capacity` with a baseline that predicts the median."""
    labelled_df = predictions_df.filter("output_mw > 0")
    median = labelled_df.select(
        percentile_approx("output_mw", 0.5, accuracy=1000)
    ).scalar()
    return labelled_df.withColumn("median_mw", median).selectExpr(
        "count(*) AS n_examples",
        "avg(abs(ln(predicted_mw / output_mw))) AS error",
        "avg(abs(ln(median_mw / output_mw))) AS baseline_error",
    )
