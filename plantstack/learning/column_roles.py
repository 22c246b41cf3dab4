"""Classify column roles from their values to catch layouts that the detection rules get wrong.

The rules only recognise a few English headers and one positional order, and misfire on plant names like `Unit 2 West`.
Layouts with a trusted header provide the training data, and every field is then classified from its values alone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    expr,
    lit,
    posexplode,
    translate,
    try_element_at,
)

from plantstack.functions.columns import with_optimizer_barrier, typed_literal
from plantstack.functions.text import strip
from plantstack.learning import crossfit
from plantstack.operators.layouts import (
    LAYOUT_KEYS,
    field_values,
    list_layouts,
    resolve_capacity_column,
)
from plantstack.sources.scratch import materialize

CAPACITY_HEADER_PATTERN = "(?i)output|capacity"

# These fields are added and named by the extraction step, so they need no classification.
LINK_FIELDS = ("plant_url", "wikidata_url")

# Maps each field name to its role in the cleaning step, unless that field is parsed as the capacity.
CLEANING_ROLES = {
    "Name": "name",
    "Operator": "operator",
    "Operator_Name": "operator",
    "Source": "source",
    "Method": "method",
}

# A field's tokens are hashed into PROFILE_BUCKETS buckets. Counts are then normalized: each bucket is repeated
# ceil(PROFILE_SHARES * its fraction of the field's tokens) times.
PROFILE_BUCKETS = 4096
PROFILE_SHARES = 24

# Minimum model confidence required to flag a disagreement with the rules.
MIN_CONFIDENCE = 0.8


def _build_field_profiles(records_df: DataFrame) -> DataFrame:
    """Build each field's hashed `tokens` from its words (digits masked as 9) and shapes, e.g. word count and casing."""
    field_keys = [*LAYOUT_KEYS, "pos"]
    mask_links_expr = f"zip_with(field_names, field_values, (name, value) -> IF(name IN {LINK_FIELDS}, NULL, value))"
    shape_expr = "concat_ws(' ', least(size(words), 4), text = lower(text), startswith(text, '9'))"
    token_counts_df = (
        field_values(
            records_df.withColumn(
                "field_values", with_optimizer_barrier(expr(mask_links_expr))
            )
        )
        .withColumn(
            "text",
            with_optimizer_barrier(translate(strip("value"), "012345678", "9" * 9)),
        )
        .filter("text != ''")
        .withColumn("words", expr("array_remove(split(lower(text), ' '), '')"))
        .selectExpr(*field_keys, f"explode(array_append(words, {shape_expr})) AS token")
        .groupBy(
            *field_keys, expr(f"string(pmod(hash(token), {PROFILE_BUCKETS})) AS token")
        )
        .count()
    )
    repeat_expr = f"bucket -> array_repeat(bucket.token, int(ceil({PROFILE_SHARES} * bucket.count / n_tokens)))"
    buckets = expr("collect_list(struct(token, count)) AS buckets")
    profiles_df = token_counts_df.groupBy(*field_keys).agg(
        buckets, expr("sum(count) AS n_tokens")
    )
    return profiles_df.selectExpr(
        *field_keys, f"flatten(transform(buckets, {repeat_expr})) AS tokens"
    )


def _flag_trusted_layouts(records_df: DataFrame) -> DataFrame:
    """Flag a layout as `trusted` if its header has a capacity column and it covers most of its scrape's records.

    A header that matches only a few rows does so by coincidence, and its names are misaligned with their values.
    """
    is_majority = 2 * col("n_records") > F.sum("n_records").over(
        Window.partitionBy("scrape_id")
    )
    has_capacity_header = exists(
        "field_names", lambda name: name.rlike(CAPACITY_HEADER_PATTERN)
    )
    return list_layouts(records_df).withColumn(
        "trusted", is_majority & has_capacity_header
    )


def learn_column_roles(records_df: DataFrame) -> DataFrame:
    """Return each layout's fields with their trusted-header role, rule-based role and role predicted from values.

    Each scrape is held out from the model that classifies it. Fields with only blank values get a null `learned_role`.
    """
    role_map = typed_literal(CLEANING_ROLES, "map<string, string>")
    resolved_df = resolve_capacity_column(records_df).selectExpr(
        *LAYOUT_KEYS, "renamed", "pos AS capacity_at"
    )
    fields_df = materialize(
        _flag_trusted_layouts(records_df)
        .join(resolved_df, LAYOUT_KEYS)
        .select("*", posexplode("field_names").alias("pos", "field_name"))
        .filter(f"field_name NOT IN {LINK_FIELDS}")
        .join(_build_field_profiles(records_df), [*LAYOUT_KEYS, "pos"], "left")
        .withColumn(
            "by_name",
            coalesce(try_element_at(role_map, expr("renamed[pos]")), lit("other")),
        )
        .selectExpr(
            "scrape_id",
            "first_row_id",
            "pos",
            "field_name",
            "IF(pos = capacity_at, 'capacity', by_name) AS rule_role",
            "tokens IS NOT NULL AS has_values",
            f"IF(trusted AND has_values, IF(field_name RLIKE '{CAPACITY_HEADER_PATTERN}', 'capacity', by_name), NULL) AS label",
            "coalesce(tokens, array()) AS tokens",
            "xxhash64(scrape_id) AS group",
        )
    )
    return crossfit.classify(fields_df).selectExpr(
        "scrape_id",
        "first_row_id",
        "pos",
        "field_name",
        "label AS header_role",
        "rule_role",
        "IF(has_values, prediction, NULL) AS learned_role",
        "IF(has_values, round(confidence, 6), NULL) AS confidence",
        f"(has_values AND prediction != rule_role AND confidence >= {MIN_CONFIDENCE}) IS TRUE AS rules_disagree",
    )
