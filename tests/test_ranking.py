from collections import Counter
from itertools import accumulate
from random import Random
from statistics import median_high, median_low

from pyspark.sql.functions import col, expr

from plantstack.operators import ranking
from tests.support import assert_same_rows


def test_median_bounds_are_exact(frame):
    rng = Random(0)
    groups = {
        "one": [3.0],
        "far apart": [0.0, 1e6],
        "zeros": [0.0, 0.0, 0.0, 1e-15, 7.0],
        "in one band": [1 + rng.random() * 1e-6 for _ in range(200)],
        "repeats": [float(rng.randrange(4)) for _ in range(301)],
        "spread": [rng.lognormvariate(0, 4) for _ in range(1000)],
    }
    counts = [
        (group, value, n)
        for group, values in groups.items()
        for value, n in Counter(values).items()
    ]
    bounds_df = ranking.compute_median_bounds(
        frame("g string, value double, times bigint", counts), ["g"], "value", "times"
    )
    assert_same_rows(
        bounds_df,
        [
            (group, median_low(values), median_high(values))
            for group, values in groups.items()
        ],
    )


def test_quantile_bands_are_balanced_for_skewed_ids(frame):
    ids = [*range(1000), *(n << 40 for n in range(1, 1001))]
    banded_df = ranking.with_quantile_band(
        frame("id bigint", [(n,) for n in ids]), "id", 10
    )
    bands = [row.band for row in banded_df.orderBy("id").collect()]
    assert bands == sorted(bands) and max(Counter(bands).values()) <= 250


def test_running_totals_accumulate_across_bands(frame):
    values = [Random(n).randrange(1000) / 8 for n in range(300)]
    df = frame(
        "id bigint, band bigint, value double",
        [(n, n**2 // 5000, value) for n, value in enumerate(values)],
    )
    totals_df = ranking.add_running_totals(
        df.repartition(5), {"so_far": "value"}, ["band"], ["id"]
    )
    assert_same_rows(totals_df.select("id", "so_far"), enumerate(accumulate(values)))


def test_previous_value_is_found_across_bands_of_any_size(frame):
    ids = [0, 1, 2, 3, 10, 20, 21, 30, 31, 32, 50]
    df = frame("g int, id bigint", [(group, n) for group in (0, 1) for n in ids])
    lagged_df = ranking.with_previous_value(
        df, col("id"), ["g"], expr("id div 10"), ["id"]
    )
    assert_same_rows(
        lagged_df,
        [
            (group, n, prev_id)
            for group in (0, 1)
            for n, prev_id in zip(ids, [None, *ids])
        ],
    )
