"""Record linkage: match rows without a `plant_url` to the most likely plant listing.

The best score, and whether another URL ties with it, are the same as for an all-pairs comparison within each area.
Throughout this module, `asked` holds the query records and `listed` the reference listings.

Listings are deduplicated, assigned to blocks by a blocking key (`ladder`) and sorted by size (`rung`) within each
block. A block has one scope per field: a specific value, missing values, or all listings. In the block whose scopes
reflect how a query agrees with its best match, only size distinguishes that match. A query is therefore compared only
with its nearest neighbours, regardless of how many listings share its name.

Each query first searches the blocks for its exact name. The resulting score sets the minimum similarity another name
needs to score as well, and all such names are found by trigram prefix filtering (Xiao, Wang, Lin and Yu, 2008). This
similarity join is partitioned into tiles of bounded size. Trigrams are generated only within a tile, and each tile
emits only the names that could produce the best score.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    last,
    least,
    length,
    lit,
    md5,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from plantstack.functions.fuel import primary_tag
from plantstack.functions.text import (
    empty_to_null,
    missing_to_null,
    normalize_for_matching,
)
from plantstack.functions.trigrams import find_similar_pairs, trigram_similarity
from plantstack.operators.lookups import join_lookup
from plantstack.operators.ownership import normalize_operator
from plantstack.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Weight of each field in the match score, which ranges from 0 to 1.
FIELD_WEIGHTS = {"name": 0.55, "operator": 0.2, "fuel": 0.1, "size": 0.15}

# Similarity assumed for a field that is missing on either side.
MISSING_FIELD_SCORE = 0.35

MIN_SCORE = 0.6

# Approximate limit on name characters per tile from each side. Does not affect results.
TILE_CHARS = 2_000_000

_LOTS = 256

# Score bounds are relaxed by this much so that rounding errors cannot drop a listing exactly on a bound.
_TOLERANCE = 1e-6

# Scopes for listings with a missing field and for all listings. A value's scope is `=` followed by the value.
_LACKING, _ALL = "''", "'*'"

_MATCH_COLUMNS = ("area", "name", "operator", "fuel", "size")

_BLOCKING_KEY_SQL = (
    "xxhash64(area, name_scope, operator_scope, fuel_scope, size_scope) AS ladder"
)
_SIZE_KEY_SQL = "IF(size_scope = '=', size, 0) AS rung"
_NAME_KEY = "xxhash64(area, name_scope) AS name_key"

# A block's combination of scope types, ignoring their values. There are at most 81 kinds.
_KIND = "concat_ws(',', left(name_scope, 1), left(operator_scope, 1), left(fuel_scope, 1), size_scope) AS kind"


def _add_description_id(df: DataFrame) -> DataFrame:
    """Normalize the match fields and add `description_id`, a hash shared by rows with identical match fields."""
    fields = {
        "name": empty_to_null(normalize_for_matching("name")),
        "operator": normalize_operator(),
        "fuel": empty_to_null(primary_tag(missing_to_null("source"))),
        "size": when(F.abs("output_mw") < float("inf"), col("output_mw")),
    }
    return df.withColumns(fields).withColumn(
        "description_id", md5(to_json(struct(*_MATCH_COLUMNS)))
    )


def _match_score() -> Column:
    relative_diff = (
        "try_divide(abs(size - plant.size), greatest(abs(size), abs(plant.size)))"
    )
    similarities = {
        "name": coalesce(
            trigram_similarity("name", "plant.name"), expr("double(name = plant.name)")
        ),
        "operator": expr("double(operator = plant.operator)"),
        "fuel": expr("double(fuel = plant.fuel)"),
        "size": expr(
            f"CASE WHEN size = plant.size THEN 1 WHEN size * plant.size < 0 THEN 0 ELSE 1 - {relative_diff} END"
        ),
    }
    return sum(
        coalesce(similarities[field], lit(MISSING_FIELD_SCORE)) * w
        for field, w in FIELD_WEIGHTS.items()
    )


def _deduplicate_listings(plants: DataFrame) -> DataFrame:
    """Deduplicate listings on the match fields, keeping the latest one with a URL, or the latest if none has one."""
    listing = expr(
        "max(struct(coalesce(plant_url, '') != '' AS has_link, row_id, plant_url)) AS listing"
    )
    deduplicated = _add_description_id(plants).groupBy(*_MATCH_COLUMNS).agg(listing)
    return deduplicated.selectExpr(
        *_MATCH_COLUMNS, "listing.row_id AS plant_row_id", "listing.plant_url"
    )


def _scope_sql(field: str) -> str:
    """Return SQL for the scope of the field's value, or null if it is missing. All sizes share one scope."""
    return "IF(size IS NULL, NULL, '=')" if field == "size" else f"'=' || {field}"


def _explode_listing_scopes(listed: DataFrame, *fields: str) -> DataFrame:
    """Explode each listing into one row per combination of field scopes it belongs to."""
    for field in fields:
        scopes = f"array(coalesce({_scope_sql(field)}, {_LACKING}), {_ALL})"
        listed = listed.selectExpr("*", f"explode({scopes}) AS {field}_scope")
    return listed


def _explode_query_scopes(asked: DataFrame, *fields: str) -> DataFrame:
    """Explode each query into one row per combination of field scopes whose penalty fits its score budget (`spare`)."""
    for field in fields:
        weight = FIELD_WEIGHTS[field]
        missing_penalty = f"{weight * (1 - MISSING_FIELD_SCORE)}D"
        non_null_penalties = f"map({_scope_sql(field)}, 0D, {_LACKING}, {missing_penalty}, {_ALL}, {weight}D)"
        penalties = (
            f"IF({field} IS NULL, map({_ALL}, {missing_penalty}), {non_null_penalties})"
        )
        asked = asked.selectExpr("*", f"explode({penalties}) AS ({field}_scope, cost)")
        asked = (
            asked.withColumn("spare", expr("spare - cost"))
            .filter("spare >= 0")
            .drop("cost")
        )
    return asked


def _assign_tiles(asked: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add `tile` to both sides so that each query-listing pair within a `group` shares exactly one tile.

    Groups are hashed into a fixed number of buckets (`lot`). Small groups share a tile, and large buckets are split on
    both sides.
    """
    bucket = pmod("group", lit(_LOTS)).alias("lot")
    name_lengths = asked.select(bucket, length("name").alias("asked")).unionByName(
        listed.select(bucket, length("name").alias("listed")), allowMissingColumns=True
    )
    n_splits = (
        ceil(F.sum(side) / TILE_CHARS).alias(f"n_{side}")
        for side in ("asked", "listed")
    )
    bucket_splits = broadcast(
        materialize(name_lengths.groupBy("lot").agg(*n_splits).dropna())
    )

    def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        split_sql = f"pmod(xxhash64(name, operator, fuel, size), n_{side}) AS {side}"
        return (
            df.select("*", bucket)
            .join(bucket_splits, "lot")
            .selectExpr(
                "*",
                split_sql,
                f"explode(sequence(0, n_{other_side} - 1)) AS {other_side}",
            )
            .selectExpr(
                *df.columns, f"(asked * n_listed + listed) * {_LOTS} + lot AS tile"
            )
        )

    return replicate_to_tiles(asked, "asked", "listed"), replicate_to_tiles(
        listed, "listed", "asked"
    )


def _fuel_and_size_penalty(queries: pa.Table, listings: pa.Table) -> np.ndarray:
    """Return the amount that fuel and size subtract from each pair's `_match_score`."""
    a = queries["size"].to_numpy()
    b = listings["size"].to_numpy()
    with np.errstate(all="ignore"):
        size_similarity = np.where(
            a == b, 1, np.maximum(1 - abs(a - b) / np.maximum(abs(a), abs(b)), 0)
        )
    similarities = {
        "fuel": pc.equal(queries["fuel"], listings["fuel"]).cast("double").to_numpy(),
        "size": size_similarity,
    }
    return sum(
        FIELD_WEIGHTS[field] * (1 - np.nan_to_num(x, nan=MISSING_FIELD_SCORE))
        for field, x in similarities.items()
    )


def _find_candidate_names(asked: pa.Table, listed: pa.Table) -> pa.Table:
    """Pair each query in a tile with every name (`other`) that could score best there, and its penalty (`name_cost`).

    Only one listing per name is scored. If a name has several, any of them may match the other fields exactly, so
    fuel and size are left to the subsequent block search.
    """
    listed = listed.filter(pc.is_in(listed["group"], asked["group"]))
    names = listed.append_column("row", pa.array(np.arange(len(listed))))
    names = names.group_by(["group", "name"], use_threads=False).aggregate(
        [("row", "min"), ("row", "count")]
    )
    columns = ["group", "name", "fuel", "size"]
    combined = pa.concat_tables(
        [asked.select(columns), listed.select(columns).take(names["row_min"])]
    ).combine_chunks()
    all_names = combined["name"].combine_chunks()
    attributes = combined.select(["fuel", "size"])
    budget = asked["spare"].to_numpy()
    is_unique_name = names["row_count"].to_numpy() == 1
    min_similarity = np.maximum(1 - budget / FIELD_WEIGHTS["name"], 0)

    max_penalty = budget.copy()
    batches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for a, b, similarity in find_similar_pairs(
        all_names, combined["group"].to_numpy(), min_similarity
    ):
        name_penalty = FIELD_WEIGHTS["name"] * (1 - similarity)
        attribute_penalty = _fuel_and_size_penalty(
            attributes.take(a), attributes.take(b)
        )
        np.minimum.at(max_penalty, a, name_penalty + attribute_penalty + _TOLERANCE)
        is_candidate = (
            name_penalty + attribute_penalty * is_unique_name[b - len(asked)]
            <= max_penalty[a] + _TOLERANCE
        )
        batches.append((a[is_candidate], b[is_candidate], name_penalty[is_candidate]))
    a, b, name_penalty = map(np.concatenate, zip(*batches))
    return (
        asked.take(a)
        .append_column("other", all_names.take(b))
        .append_column("name_cost", pa.array(name_penalty))
    )


def _explode_similar_name_scopes(asked: DataFrame, listed: DataFrame) -> DataFrame:
    """Explode name and operator scopes like `_explode_query_scopes`, but for similar names that could score best."""

    def add_group_key(df: DataFrame) -> DataFrame:
        return df.filter("length(name) >= 3").withColumn(
            "group", xxhash64("area", "operator_scope")
        )

    asked = materialize(add_group_key(_explode_query_scopes(asked, "operator")))
    asked, listed = _assign_tiles(
        asked, add_group_key(_explode_listing_scopes(listed, "operator"))
    )
    schema = asked.selectExpr("*", "name AS other", "spare AS name_cost").schema
    return (
        asked.groupBy("tile")
        .cogroup(listed.select("tile", "group", "name", "fuel", "size").groupBy("tile"))
        .applyInArrow(_find_candidate_names, schema)
        .filter("other != name")
        .withColumns(
            {
                "spare": expr("spare - name_cost"),
                "name_scope": expr(_scope_sql("other")),
            }
        )
        .drop("tile", "group", "other", "name_cost")
        .distinct()
    )


def _nearest_preceding_listings(size_order: Column) -> Column:
    """Return a block's nearest preceding listings: one without a URL, one with a URL, and one with a different URL."""
    window = Window.partitionBy("ladder").orderBy(size_order, asc_nulls_last("listing"))

    def last_preceding(listing: Column) -> Column:
        return last(listing, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    listing = col("listing")
    has_url = expr("coalesce(listing.plant_url, '') != ''")
    last_with_url = last_preceding(when(has_url, listing))
    last_with_other_url = last_preceding(
        when(
            has_url & (listing["plant_url"] != last_with_url["plant_url"]),
            last_with_url,
        )
    )
    return array(
        last_preceding(when(~has_url, listing)), last_with_url, last_with_other_url
    )


def _filter_queried_listings(asked: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the listings in queried blocks. Names and block kinds that no query uses are pruned first."""

    def semi_join_queries(df: DataFrame, key: str) -> DataFrame:
        return df.join(asked.select(key).hint("shuffle_hash"), key, "left_semi")

    kinds = [row.kind for row in asked.select("kind").distinct().collect()]
    listing_sql = "struct(plant_url, plant_row_id, struct(name, operator, fuel, size) AS plant) AS listing"
    listed = _explode_listing_scopes(listed, "name")
    is_exact_name = col("name_scope").startswith("=")
    name_matches = semi_join_queries(
        listed.filter(is_exact_name).selectExpr("*", _NAME_KEY), "name_key"
    ).drop("name_key")
    block_rows = _explode_listing_scopes(
        name_matches.unionByName(listed.filter(~is_exact_name)),
        "operator",
        "fuel",
        "size",
    )
    block_rows = (
        block_rows.selectExpr(_BLOCKING_KEY_SQL, _SIZE_KEY_SQL, _KIND, listing_sql)
        .filter(col("kind").isin(kinds))
        .drop("kind")
    )
    return semi_join_queries(block_rows, "ladder")


def _score_nearest_listings(asked: DataFrame, listed: DataFrame) -> DataFrame:
    """Score each query against its nearest listings in every block that matches its name and operator scopes."""
    asked = _explode_query_scopes(asked, "fuel", "size")
    asked = materialize(
        asked.selectExpr(
            _BLOCKING_KEY_SQL,
            _SIZE_KEY_SQL,
            _KIND,
            _NAME_KEY,
            "description_id",
            *FIELD_WEIGHTS,
        )
    )
    return (
        _filter_queried_listings(asked, listed)
        .unionByName(asked.drop("kind", "name_key"), allowMissingColumns=True)
        .withColumn(
            "nearest",
            concat(
                _nearest_preceding_listings(asc("rung")),
                _nearest_preceding_listings(desc("rung")),
            ),
        )
        .filter("description_id IS NOT NULL")
        .selectExpr(
            "description_id",
            *FIELD_WEIGHTS,
            "inline(array_distinct(array_compact(nearest)))",
        )
        .select(
            "description_id",
            "plant_url",
            "plant_row_id",
            F.round(_match_score(), 6).alias("score"),
        )
    )


def _generate_candidates(
    queries: DataFrame, plants: DataFrame, min_score: float
) -> DataFrame:
    """Return scored candidates per query. If any reaches `min_score`, they include the best match and a tie, if any."""
    listed = materialize(_deduplicate_listings(plants))
    asked = queries.withColumn("spare", lit(1 + _TOLERANCE - min_score))
    initial_candidates = materialize(
        _score_nearest_listings(
            _explode_query_scopes(asked, "name", "operator"), listed
        )
    )
    best_scores = initial_candidates.groupBy("description_id").agg(
        F.max("score").alias("reached")
    )
    asked = asked.join(best_scores, "description_id", "left")
    asked = asked.withColumn(
        "spare", least("spare", 1 + _TOLERANCE - col("reached"))
    ).drop("reached")
    return initial_candidates.unionByName(
        _score_nearest_listings(_explode_similar_name_scopes(asked, listed), listed)
    )


def link_to_plants(
    df: DataFrame, plants: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the best match's `plant_row_id`, `plant_url` and `score` for each distinct `row_id`.

    All three are null if no plant in the row's area reaches `min_score`, or if plants with different URLs tie for the
    best score. Rows with identical match fields, such as a plant repeated across snapshots, are matched only once.
    """
    df = materialize(
        _add_description_id(df)
        .select("row_id", "description_id", *_MATCH_COLUMNS)
        .distinct()
    )
    url_candidates_sql = (
        "collect_list(struct(score, plant_url)) FILTER (WHERE plant_url != '')"
    )
    best_matches = (
        _generate_candidates(df.drop("row_id").distinct(), plants, min_score)
        .groupBy("description_id")
        .agg(
            expr("max(struct(score, plant_url, plant_row_id)) AS best"),
            expr(f"{url_candidates_sql} AS rivals"),
        )
        .filter(col("best.score") >= min_score)
        .filter(
            "NOT exists(rivals, rival -> rival.score = best.score AND rival.plant_url != best.plant_url)"
        )
    )
    match_lookup = (
        df.groupBy("description_id")
        .agg(count("*").alias("n_rows"))
        .join(best_matches, "description_id", "left")
    )
    linked = join_lookup(df, match_lookup, ["description_id"], "n_rows")
    return linked.select(
        "row_id", "area", "best.plant_row_id", "best.plant_url", "best.score"
    )


def link_unlinked_plants(
    history: DataFrame, plants: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Apply `link_to_plants` to the snapshot rows whose `plant_url` is null or empty."""
    return link_to_plants(
        history.filter("plant_url IS NULL OR plant_url = ''"), plants, min_score
    )
