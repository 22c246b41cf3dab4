"""Global ordering and prefix sums using range partitioning, so that no task processes more than one range of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, get, lit, shiftright, when

from plantstack.functions.columns import ColumnOrName, typed_literal

_MAX_ID = 2**63 - 1

# Sort keys for the rows within each range assigned by `with_id_range`.
ID_SORT_KEYS = ("sort_id", "tie")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _count_boundaries_below(boundaries: Sequence[int], inclusive: bool) -> Column:
    """Count the sorted `boundaries` below `sort_id` (or equal to it, if `inclusive`) using binary search."""
    boundary_array = typed_literal(list(boundaries), "array<bigint>")
    steps = typed_literal(
        [2**bit for bit in reversed(range(len(boundaries).bit_length()))], "array<int>"
    )

    def advance(count: Column, step: Column) -> Column:
        boundary = get(boundary_array, count + step - 1)
        is_below = (
            boundary <= col("sort_id") if inclusive else boundary < col("sort_id")
        )
        return when(is_below, count + step).otherwise(count)

    return aggregate(steps, lit(0), advance)


def with_id_range(df: DataFrame, tie: Column) -> DataFrame:
    """Add `range_no` (one range per shuffle partition) and `ID_SORT_KEYS`, which together order the rows by `doc_id`.

    Null ids sort last. Ties are broken by the 64-bit hash `tie`, which also salts a skewed id across the ranges it
    spans. The range boundaries are quantiles of the id column, embedded in the plan as literals so that every consumer
    and every retry assigns a row to the same range. They affect only the partition balance, never the order.
    """
    n_ranges = shuffle_partitions(df.sparkSession)
    df = df.withColumns(
        {"sort_id": coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)), "tie": tie}
    )
    quantiles = df.approxQuantile(
        "sort_id", [n / n_ranges for n in range(n_ranges)], 0.05 / n_ranges
    )
    bounds = [min(int(quantile), _MAX_ID) for quantile in quantiles[1:]]
    first = _count_boundaries_below(bounds, inclusive=False)
    last = _count_boundaries_below(bounds, inclusive=True)
    salt = shiftright((shiftright("tie", 32) + 2**31) * (last - first + 1), 32)
    # Make the column non-nullable, so that a join on it doesn't repeat the binary search in an inferred null filter.
    return df.withColumn("range_no", coalesce((first + salt).cast("int"), lit(0)))


def repartition_by_id_range(df: DataFrame) -> DataFrame:
    """Repartition the output of `with_id_range` so that partition `n` holds range `n`."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), "range_no")


def exclusive_prefix_sum(
    column: ColumnOrName, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> Column:
    """Return the sum over the preceding rows of the group, or 0 for its first row."""
    preceding_rows = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(preceding_rows), lit(0))


def range_offsets(
    df: DataFrame, sums: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and `range_no`, with each of `sums` totalled over the group's preceding ranges."""
    totals = df.groupBy(*by, "range_no").agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    return totals.withColumns(
        {name: exclusive_prefix_sum(name, ["range_no"], by) for name in sums}
    )


def with_prefix_sums(
    df: DataFrame,
    offsets: DataFrame,
    sums: Mapping[str, Column],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group exclusive prefix sum for each of `sums`: the sum within the range plus its `range_offsets`."""
    keys = [*by, "range_no"]
    prefix_sums = {
        name: col(name) + exclusive_prefix_sum(value, order_by, keys)
        for name, value in sums.items()
    }
    return df.join(offsets, keys).withColumns(prefix_sums)
