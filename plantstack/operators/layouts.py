"""Works out which field of a raw record holds the capacity, and what the positional fields mean.

A layout is the records of one scrape that have the same field names. Layouts are rows here, not schemas: every
one is scored and resolved in the same job, however many there are.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    least,
    lit,
    lower,
    map_from_arrays,
    nullifzero,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from plantstack.functions.columns import (
    with_optimizer_barrier,
    typed_literal,
    deduplicate_column_names,
)
from plantstack.functions.quantity import has_power_unit, looks_like_power
from plantstack.operators.ranking import ordered_window, top_per_group

LAYOUT_KEYS = ["scrape_id", "layout"]

CAPACITY_FIELD = "Power_Output"
FALLBACK_FIELD = "Output"

# What positional fields are called when the fourth holds the capacity, and when it doesn't.
NAMES_WITH_CAPACITY = (
    "Name",
    "Operator",
    "Operator_Name",
    CAPACITY_FIELD,
    "Source",
    "Method",
)
NAMES_WITHOUT_CAPACITY = ("Name", "Operator", "Operator_Name", "Source", "Method")

# `union_layouts` starts a further table after this many fields.
FIELDS_PER_TABLE = 1000


@dataclass(frozen=True)
class DetectionRules:
    """Settings of the two passes: the first picks the names of positional fields, the second the field to parse."""

    capacity_words: tuple[str, ...] = ("output", "power", "capacity")
    first_sample: int = 10
    first_share: float = 0.5
    second_sample: int = 20
    second_share: float = 0.3
    never_capacity: tuple[str, ...] = ("Output_MW", "Source", "Name", "Operator")


DEFAULT_RULES = DetectionRules()


def positional_names(with_capacity: bool) -> dict[str, str]:
    """The new names of `col_0`, `col_1` and so on."""
    names = NAMES_WITH_CAPACITY if with_capacity else NAMES_WITHOUT_CAPACITY
    return {f"col_{position}": name for position, name in enumerate(names)}


def with_layout(records: DataFrame) -> DataFrame:
    """Add `layout`, a 64-bit digest of the field names. It only has to tell one scrape's few layouts apart."""
    return records.withColumn("layout", xxhash64("field_names"))


def list_layouts(records: DataFrame) -> DataFrame:
    """One row per layout, with its `field_names`, its `first_row_id` and `n_records`."""
    layouts = records.groupBy("scrape_id", "field_names")
    return with_layout(
        layouts.agg(
            F.min("row_id").alias("first_row_id"), count("*").alias("n_records")
        )
    )


def field_values(records: DataFrame) -> DataFrame:
    """One row per non-null `value` of each record, with its layout and its `pos` from 0."""
    cells = with_layout(records).select(
        *LAYOUT_KEYS, "row_id", posexplode("field_values").alias("pos", "value")
    )
    return cells.filter("value IS NOT NULL")


def _first_n_values(values: DataFrame, n: int) -> DataFrame:
    return top_per_group(values, [*LAYOUT_KEYS, "pos"], ["row_id"], n, rank="sample_no")


def first_non_null(records: DataFrame, n: int) -> DataFrame:
    """The first `n` non-null values of each field of each layout, numbered by `sample_no`."""
    return _first_n_values(field_values(records), n)


def unit_column_hints(records: DataFrame, n_records: int = 5) -> DataFrame:
    """For every field name of every scrape, whether it looks like a power figure in any of the first records."""
    first_records = top_per_group(records, ["scrape_id"], ["row_id"], n_records)
    seen = first_records.selectExpr(
        "scrape_id",
        "inline(arrays_zip(field_names, field_values)) AS (field_name, value)",
    )
    all_names = list_layouts(records).selectExpr(
        "scrape_id", "explode(field_names) AS field_name", "'' AS value"
    )
    fields = seen.union(all_names).groupBy("scrape_id", "field_name")
    return fields.agg(bool_or(looks_like_power("value")).alias("has_units"))


def _first_pass_position(rules: DetectionRules) -> Column:
    """Position of the leftmost field that qualifies by its name or, at `by_content`, by its values."""
    by_name = transform(
        "field_names", lambda name: lower(name).rlike("|".join(rules.capacity_words))
    )
    return least(_index_of(by_name, True), "by_content")


def _index_of(array: Column | str, value: object) -> Column:
    """Position from 0 of a value's first occurrence, or null."""
    return nullifzero(array_position(array, value)).cast("int") - 1


def detect_capacity_column(
    records: DataFrame, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """The first pass, field by field: each one's sample, its `hits`, and whether it is the `chosen` one."""
    fields = (
        first_non_null(records, rules.first_sample)
        .groupBy(*LAYOUT_KEYS, "pos")
        .agg(
            expr(
                "sort_array(collect_list(struct(sample_no, value))).value AS sample_values"
            ),
            count_if(looks_like_power("value")).cast("int").alias("hits"),
        )
    )
    scores = fields.groupBy(*LAYOUT_KEYS).agg(
        expr(
            "map_from_entries(collect_list(struct(pos, struct(sample_values, hits)))) AS samples"
        ),
        expr(
            f"min(pos) FILTER (WHERE hits / size(sample_values) >= {rules.first_share}D) AS by_content"
        ),
    )
    return (
        list_layouts(records)
        .join(scores, LAYOUT_KEYS, "left")
        .withColumn("choice", _first_pass_position(rules))
        .select("*", posexplode("field_names").alias("pos", "field_name"))
        .selectExpr(
            "scrape_id",
            "first_row_id",
            "pos",
            "field_name",
            "coalesce(samples[pos].sample_values, array()) AS sample_values",
            "coalesce(samples[pos].hits, 0) AS hits",
            "pos <=> choice AS chosen",
        )
    )


def _score_field_contents(records: DataFrame, rules: DetectionRules) -> DataFrame:
    """Per layout, the leftmost field whose values pass the first test, and all whose values pass the second.

    Both passes are scored from one sample, and values are reduced to two flags before they are shuffled.
    """
    flags = (
        field_values(records)
        .withColumn("loose", looks_like_power("value"))
        .withColumn("strict", col("loose") & has_power_unit("value"))
    )
    shares = (
        _first_n_values(
            flags.drop("value"), max(rules.first_sample, rules.second_sample)
        )
        .groupBy(*LAYOUT_KEYS, "pos")
        .agg(
            expr(
                f"avg(int(loose)) FILTER (WHERE sample_no <= {rules.first_sample}) AS loose"
            ),
            expr(
                f"avg(int(strict)) FILTER (WHERE sample_no <= {rules.second_sample}) AS strict"
            ),
        )
    )
    passes_first = f"loose >= {rules.first_share}D"
    passes_second = f"strict >= {rules.second_share}D"
    return (
        shares.filter(f"{passes_first} OR {passes_second}")
        .groupBy(*LAYOUT_KEYS)
        .agg(
            expr(f"min(pos) FILTER (WHERE {passes_first}) AS by_content"),
            expr(f"collect_list(pos) FILTER (WHERE {passes_second}) AS with_units"),
        )
    )


def _apply_resolution(
    layouts: DataFrame, first_choice: Column, candidates: Mapping[str, Column]
) -> DataFrame:
    """Add the fields `renamed` as the first choice implies, and the `pos` and `reason` of the first candidate."""
    with_capacity, without_capacity = (
        typed_literal(positional_names(has), "map<string, string>")
        for has in (True, False)
    )
    new_names = when(
        get("field_names", first_choice) == "col_3", with_capacity
    ).otherwise(without_capacity)
    reason = coalesce(
        *(when(pos.isNotNull(), reason) for reason, pos in candidates.items()),
        lit("none"),
    )
    return (
        layouts.withColumn("new_names", with_optimizer_barrier(new_names))
        .withColumn(
            "renamed",
            expr("transform(field_names, name -> coalesce(new_names[name], name))"),
        )
        .withColumns({"pos": coalesce(*candidates.values()), "reason": reason})
    )


def _resolve_from_scores(layouts: DataFrame, rules: DetectionRules) -> DataFrame:
    allowed = F.filter(
        "with_units", lambda pos: ~get("renamed", pos).isin(*rules.never_capacity)
    )
    candidates = {
        "name": _index_of("renamed", CAPACITY_FIELD),
        "content": array_min(allowed),
        "fallback": _index_of("renamed", FALLBACK_FIELD),
    }
    return _apply_resolution(layouts, _first_pass_position(rules), candidates)


def resolve_capacity_column(
    records: DataFrame,
    rules: DetectionRules = DEFAULT_RULES,
    capacity_column: str | None = None,
) -> DataFrame:
    """Both passes: per layout its `renamed` fields, the `capacity_field` to parse, its `pos` and the `reason`.

    Naming the raw `capacity_column` skips the sampling and takes that field wherever a layout has it.
    """
    layouts = list_layouts(records)
    if capacity_column is None:
        layouts = _resolve_from_scores(
            layouts.join(_score_field_contents(records, rules), LAYOUT_KEYS, "left"),
            rules,
        )
    else:
        given = _index_of("field_names", capacity_column)
        layouts = _apply_resolution(layouts, given, {"given": given})
    return layouts.selectExpr(
        *LAYOUT_KEYS,
        "first_row_id",
        "n_records",
        "renamed",
        "get(renamed, pos) AS capacity_field",
        "pos",
        "reason",
    )


def resolve_nested_layouts(
    scrapes: DataFrame, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """Both passes, without a shuffle, for scrapes that each hold their `records` in one row, as a page does.

    Gives one row per layout with its own `records`, its `renamed` fields, and the capacity's `pos` and `reason`.
    """

    def passing(test: Callable[[Column], Column], n: int, share: float) -> Column:
        def position_if_passing(sample: Column, pos: Column) -> Column:
            sample = F.slice(sample, 1, n)
            return when(
                try_divide(size(F.filter(sample, test)), size(sample)) >= share, pos
            )

        return array_compact(transform("samples", position_if_passing))

    samples = "transform(field_names, (name, pos) -> array_compact(transform(records, r -> r.field_values[pos])))"
    layouts = (
        scrapes.withColumn(
            "field_names", expr("explode(array_distinct(records.field_names))")
        )
        .withColumn(
            "records",
            with_optimizer_barrier(
                expr("filter(records, r -> r.field_names = field_names)")
            ),
        )
        .withColumn("samples", with_optimizer_barrier(expr(samples)))
        .withColumn(
            "by_content",
            array_min(passing(looks_like_power, rules.first_sample, rules.first_share)),
        )
        .withColumn(
            "with_units",
            with_optimizer_barrier(
                passing(has_power_unit, rules.second_sample, rules.second_share)
            ),
        )
    )
    return _resolve_from_scores(layouts, rules).select(
        *scrapes.columns, "renamed", "pos", "reason"
    )


def field_inventory(records: DataFrame) -> DataFrame:
    """One row per distinct field name: its `pos` in first-seen order, and the records that have and fill it."""
    cells = records.select(
        "row_id", "field_values", posexplode("field_names").alias("place", "field_name")
    )
    by_place = cells.groupBy("field_name", "place").agg(
        F.min("row_id").alias("row_id"),
        count("*").alias("n_present"),
        expr("count(get(field_values, place)) AS n_filled"),
    )
    fields = by_place.groupBy("field_name").agg(
        F.min(struct("row_id", "place")).alias("first_seen"),
        F.sum("n_present").alias("n_present"),
        F.sum("n_filled").alias("n_filled"),
    )
    return fields.select(
        "field_name",
        (row_number().over(ordered_window([], "first_seen")) - 1).alias("pos"),
        "n_present",
        "n_filled",
        (records.select(count("*")).scalar() - col("n_filled")).alias("n_null"),
    )


def union_layouts(
    records: DataFrame, inventory: DataFrame | None = None
) -> list[DataFrame]:
    """All records side by side: a column per field name in first-seen order, null where a record lacks it.

    The columns come in tables of `FIELDS_PER_TABLE`, so usually in one. Each starts with `row_id` and has all records.
    Pass the `field_inventory` if it is at hand, to save a scan.
    """
    inventory = field_inventory(records) if inventory is None else inventory
    names = [
        name for _, name in sorted(inventory.select("pos", "field_name").collect())
    ]
    columns = deduplicate_column_names(["row_id", *names])[1:]
    fields = records.select(
        "row_id", map_from_arrays("field_names", "field_values").alias("fields")
    )
    values = [col("fields")[name].alias(column) for name, column in zip(names, columns)]
    starts = range(0, len(values) or 1, FIELDS_PER_TABLE)
    return [
        fields.select("row_id", *values[start : start + FIELDS_PER_TABLE])
        for start in starts
    ]
