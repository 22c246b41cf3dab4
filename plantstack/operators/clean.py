"""Clean raw rows into the plant table: rename columns, convert capacities to MW and normalize text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from plantstack.functions.columns import quoted_col
from plantstack.functions.quantity import to_megawatts
from plantstack.functions.text import fold, strip
from plantstack.operators.layouts import (
    CAPACITY_FIELD,
    DEFAULT_RULES,
    LAYOUT_KEYS,
    DetectionRules,
    positional_names,
    resolve_capacity_column,
    resolve_nested_layouts,
    with_layout,
)
from plantstack.operators.lookups import join_lookup
from plantstack.sources.scratch import MaterializedFrame, materialize_with_stats

# Raw fields that map to plant table columns. The column names are the lowercased field names.
PLANT_FIELDS = (
    "Name",
    "Operator",
    "Operator_Name",
    "Source",
    "Method",
    "plant_url",
    "wikidata_url",
)


def rename_positional(
    raw_df: DataFrame, capacity_column: str | None = "col_3"
) -> DataFrame:
    """Rename the positional columns (`col_0`, `col_1`, ...) based on the detected `capacity_column`."""
    return raw_df.withColumnsRenamed(
        {
            old: new.lower()
            for old, new in positional_names(capacity_column == "col_3").items()
        }
    )


def derive_capacity(df: DataFrame, column: str | None) -> DataFrame:
    """Replace a capacity string column with `output_raw` and `output_mw`. Both are null if `column` is None."""
    if column is None:
        return df.withColumns(
            {
                "output_raw": lit(None).cast("string"),
                "output_mw": lit(None).cast("double"),
            }
        )
    other_columns = [quoted_col(name) for name in df.columns if name != column]
    return df.select(*other_columns, quoted_col(column).alias("output_raw")).withColumn(
        "output_mw", to_megawatts("output_raw")
    )


def normalize_text(df: DataFrame) -> DataFrame:
    """Trim `name`, `operator`, `source` and `method` where present, and lowercase `source`."""
    normalizers = {"name": strip, "operator": strip, "source": fold, "method": strip}
    return df.withColumns(
        {name: normalizers[name](name) for name in df.columns if name in normalizers}
    )


def clean_known_layout(raw_df: DataFrame) -> DataFrame:
    """Clean rows in the standard layout, where the fourth cell is the capacity. Uses only a projection."""
    return normalize_text(
        derive_capacity(rename_positional(raw_df), CAPACITY_FIELD.lower())
    )


def _with_column_mapping(layouts: DataFrame) -> DataFrame:
    """Add a `plan` struct to resolved layouts with the indexes of the capacity, plant fields and extra fields."""
    field_literals = ", ".join(f"'{name}'" for name in PLANT_FIELDS)
    field_indexes_sql = f"transform(array({field_literals}), name -> nullif(int(array_position(renamed, name)) - 1, pos))"
    mapping_sql = "struct(pos AS capacity_at, fields_at, extras_at, transform(extras_at, i -> renamed[i]) AS extras)"
    return (
        layouts.withColumn("fields_at", expr(field_indexes_sql))
        .withColumn(
            "extras_at",
            expr(
                "array_except(transform(renamed, (name, i) -> i), fields_at || array(pos))"
            ),
        )
        .withColumn("plan", expr(mapping_sql))
    )


def _apply_column_mapping(
    records: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    mapped_df = records.selectExpr(
        *passthrough_columns,
        *(
            f"get(field_values, plan.fields_at[{i}]) AS {name.lower()}"
            for i, name in enumerate(PLANT_FIELDS)
        ),
        "map_from_arrays(plan.extras, transform(plan.extras_at, i -> get(field_values, i))) AS extra_fields",
        "get(field_values, plan.capacity_at) AS capacity",
    )
    return normalize_text(derive_capacity(mapped_df, "capacity"))


def clean_plants(
    records: DataFrame, layouts: DataFrame | MaterializedFrame | None = None
) -> DataFrame:
    """Clean raw records with mixed layouts into a single schema, collecting unmapped fields in `extra_fields`.

    `layouts` is the output of `resolve_capacity_column`; if omitted, it is computed with the default rules. Other
    input columns pass through. The records are shuffled only if there are too many layouts to broadcast.
    """
    layouts = materialize_with_stats(
        resolve_capacity_column(records) if layouts is None else layouts
    )
    mappings = layouts._replace(
        rows=_with_column_mapping(layouts.rows).select(
            *LAYOUT_KEYS, "n_records", "plan"
        )
    )
    joined_df = join_lookup(with_layout(records), mappings, LAYOUT_KEYS, "n_records")
    return _apply_column_mapping(
        joined_df, records.drop("field_names", "field_values").columns
    )


def clean_nested_records(
    scrapes: DataFrame, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """Clean `table_to_records` output like `clean_plants`, but without a shuffle. Each page is one scrape."""
    passthrough_columns = scrapes.drop("records").columns
    layouts = _with_column_mapping(resolve_nested_layouts(scrapes, rules))
    return _apply_column_mapping(
        layouts.selectExpr(*passthrough_columns, "plan", "inline(records)"),
        [*passthrough_columns, "row_no"],
    )
