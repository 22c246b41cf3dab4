"""Ranks, running totals and medians over groups that may be too large for one task.

A window function processes each group in a single task. These operators range-partition each group into bands by
sort order, process the bands in parallel, and pass only one row per band through the group-level window.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log2,
    row_number,
    when,
)

from plantstack.functions.columns import ColumnOrName
from plantstack.functions.numeric import total

_BANDS_PER_DOUBLING = 1024
_SAMPLE_PER_BAND = 200


def ordered_window(by: Sequence[ColumnOrName], *order: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by `by` and sorted by `order`. An empty `by` gives a global window."""
    return Window.partitionBy(*by).orderBy(*order)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Apply a row frame for running totals. Spark's default range frame would give tied rows the same total."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the top `n` rows of each group, ranked from 1.

    For `n` up to 1,000, Spark applies the limit in each task before the shuffle, so large groups don't cause skew.
    """
    return df.withColumn(rank, row_number().over(ordered_window(by, *order))).filter(
        f"{rank} <= {n}"
    )


def magnitude_band(value: ColumnOrName) -> Column:
    """Bucket non-negative values into ascending log-scale bands, each less than 0.1% wide."""
    return floor(log2(greatest(value, lit(1e-12))) * _BANDS_PER_DOUBLING)


def with_quantile_band(
    df: DataFrame, column: str, n_bands: int | None = None
) -> DataFrame:
    """Add a `band` column that is non-decreasing in `column` and splits the rows into roughly equal-sized ranges.

    Defaults to one band per shuffle partition. As in Spark's range partitioning, the boundaries are estimated from a
    sample. They affect load balancing only, not results.
    """
    n_bands = n_bands or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = df.select(column).sample(
        min(_SAMPLE_PER_BAND * n_bands / max(df.count(), 1), 1.0), seed=0
    )
    quantiles = sample.approxQuantile(
        column, [i / n_bands for i in range(n_bands)], relativeError=0.1 / n_bands
    )
    splits = [-math.inf, *sorted(set(quantiles or [0.0])), math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol="band").transform(df)


def add_running_totals(
    df: DataFrame,
    sum_cols: Mapping[str, str],
    band_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    subtotals: DataFrame | None = None,
) -> DataFrame:
    """Add running totals per `by` group, ordered by `band_cols` and then `order`, including the current row.

    `sum_cols` maps each output column to the input column to sum. Band and group columns must not be null. `df` is
    scanned twice unless `subtotals` provides the same columns pre-aggregated by group and band, or at a finer grain.
    """
    keys = [*by, *band_cols]
    preceding_bands = preceding_frame(ordered_window(by, *band_cols))
    within_band = cumulative_frame(ordered_window(keys, *order))
    offsets = (
        (df if subtotals is None else subtotals)
        .groupBy(*keys)
        .agg(*(total(column).alias(name) for name, column in sum_cols.items()))
        .withColumns({name: total(name, preceding_bands) for name in sum_cols})
    )
    return df.join(offsets, keys).withColumns(
        {
            name: col(name) + total(column, within_band)
            for name, column in sum_cols.items()
        }
    )


def compute_median_bounds(
    histogram: DataFrame, by: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's exact `lower_middle` and `upper_middle` from a histogram of non-negative values.

    The two are equal when the count is odd. Only the bands that contain them are sorted.
    """
    contains_median = "upto >= (size + 1) div 2 AND upto - n <= size div 2"
    banded = histogram.withColumn("band", magnitude_band(value_col))
    median_bands = (
        banded.groupBy(*by, "band")
        .agg(F.sum(count_col).alias("n"))
        .withColumn(
            "upto", F.sum("n").over(cumulative_frame(ordered_window(by, "band")))
        )
        .withColumn("size", F.sum("n").over(Window.partitionBy(*by)))
        .filter(contains_median)
        .selectExpr(*by, "band", "size", "upto - n AS below")
    )
    return (
        banded.join(median_bands, [*by, "band"])
        .groupBy(*median_bands.columns, value_col)
        .agg(F.sum(count_col).alias("n"))
        .withColumn(
            "upto",
            col("below")
            + F.sum("n").over(
                cumulative_frame(ordered_window([*by, "band"], value_col))
            ),
        )
        .filter(contains_median)
        .groupBy(*by)
        .agg(
            F.min(value_col).alias("lower_middle"),
            F.max(value_col).alias("upper_middle"),
        )
    )


def with_previous_value(
    df: DataFrame, value: Column, by: Sequence[str], band: Column, order: Sequence[str]
) -> DataFrame:
    """Add `previous`, the lag of a non-null `value` within each group. `band` must be non-decreasing in `order`.

    Most rows are resolved within their band. Only each band's first and last rows share a cross-band window partition.
    """
    within_band = ordered_window([*by, "band"], *order)
    inner_band = when(
        lag("own").over(within_band).isNotNull()
        & lead("own").over(within_band).isNotNull(),
        band,
    )
    across_bands = ordered_window([*by, "inner_band"], *order)
    return (
        df.withColumns({"own": value, "band": band})
        .withColumns(
            {"previous": lag("own").over(within_band), "inner_band": inner_band}
        )
        .withColumn("previous", coalesce("previous", lag("own").over(across_bands)))
        .drop("own", "band", "inner_band")
    )
