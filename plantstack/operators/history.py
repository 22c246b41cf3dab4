"""Track changes to plants across snapshots.

A run is one area's snapshot, keyed by `area` and `scraped_at`. A plant is keyed by `area` and a non-null
`plant_url`; for duplicates within a run, the row with the highest `row_id` is kept. Rows are deduplicated per plant
and run before any window function is applied, so a window partition never has more rows than its area has runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count_if,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from plantstack.functions.columns import month_start
from plantstack.functions.numeric import round_mw, total
from plantstack.operators.dispatch import installed_capacity
from plantstack.operators.fleet import with_fuel
from plantstack.operators.lookups import HOT_KEY_ROWS, HOT_KEYS, broadcast_if_small
from plantstack.operators.merit import (
    DEFAULT_COSTS,
    CostTable,
    capacity_by_cost,
    get_generating_plants,
)
from plantstack.operators.ranking import ordered_window, cumulative_frame
from plantstack.sources.scratch import checkpoint

RUN = ["area", "scraped_at"]
PLANT = ["area", "plant_url"]
TRACKED_COLUMNS = ("name", "operator", "source", "method", "output_mw")

# Use fewer shuffle partitions if the history is too small to give each one this many rows.
MIN_PARTITION_ROWS = 25_000


def drop_redelivered_rows(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `row_id` and `columns`, and deduplicate redelivered rows. Only the selected columns are shuffled."""
    return history.select("row_id", *columns).distinct()


def newest_runs(history: DataFrame) -> DataFrame:
    """Return the latest `scraped_at` for each area."""
    return history.groupBy("area").agg(F.max("scraped_at").alias("scraped_at"))


def numbered_runs(history: DataFrame) -> DataFrame:
    """Return each run with its `run_no` within the area and the adjacent runs' timestamps, `previous_at` and `next_at`."""
    runs = history.select(*RUN).distinct()
    area_window = ordered_window(["area"], "scraped_at")
    return runs.withColumns(
        {
            "run_no": row_number().over(area_window),
            "previous_at": lag("scraped_at").over(area_window),
            "next_at": lead("scraped_at").over(area_window),
        }
    )


def latest_listings(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the highest `row_id` and that row's `columns` for each plant and `by` group."""
    latest_values = [F.expr(f"max_by({name}, row_id) AS {name}") for name in columns]
    return (
        rows.filter("plant_url IS NOT NULL")
        .groupBy(*PLANT, *by)
        .agg(F.expr("max(row_id) AS row_id"), *latest_values)
    )


def plant_observations(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate the history to one row per plant and run."""
    return latest_listings(history, columns, ["scraped_at"])


def _repartition_by_plant(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition rows with a `plant_url` by plant, so `plant_observations` and per-plant windows need no further shuffle.

    All rows of a hot URL would land in one task, so they are pre-aggregated to one row per plant and run. Hot URLs
    are detected with an approximate top-k sketch; its errors affect only load balancing, never the results.
    """
    rows = history.filter("plant_url IS NOT NULL").select(
        "row_id", *RUN, "plant_url", *columns
    )
    n_rows, top_urls = rows.selectExpr(
        "count(*)", f"approx_top_k(plant_url, {HOT_KEYS})"
    ).first()
    if hot_urls := [url for url, count in top_urls if count >= HOT_KEY_ROWS]:
        is_hot = col("plant_url").isin(hot_urls)
        rows = rows.filter(~is_hot).unionByName(
            plant_observations(rows.filter(is_hot), columns)
        )
    # A plant's rows are very similar, so sorting them first improves shuffle compression. The partition count is
    # explicit because adaptive query execution would coalesce partitions by compressed size and overload the tasks.
    n_partitions = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_rows // MIN_PARTITION_ROWS,
    )
    return rows.sortWithinPartitions(*PLANT, "scraped_at").repartition(
        max(n_partitions, 1), *PLANT
    )


def _plant_window() -> WindowSpec:
    return ordered_window(PLANT, "scraped_at")


def _previous_value(column: Column | str) -> Column:
    return lag(column).over(_plant_window())


def _observations_with_run_flags(
    history: DataFrame, runs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return observations with flags for presence in the area's previous run (`was_there`) and next run (`stays`)."""
    return (
        plant_observations(history, columns)
        .join(runs, RUN)
        .withColumns(
            {
                "was_there": coalesce(
                    _previous_value("scraped_at") == col("previous_at"), lit(False)
                ),
                "stays": coalesce(
                    lead("scraped_at").over(_plant_window()) == col("next_at"),
                    lit(False),
                ),
            }
        )
    )


def snapshot_diff(history: DataFrame) -> DataFrame:
    """Return the plants `added`, `removed` or `changed` in each run, compared with the area's previous run."""
    changed_fields_sql = ", ".join(
        f"IF(old.{name} <=> {name}, NULL, '{name}')" for name in TRACKED_COLUMNS
    )
    # An observation emits up to two events: an addition or change in its own run, and a removal in the next run.
    events_sql = """
        stack(2,
            scraped_at, previous_at, IF(was_there, IF(size(fields) > 0, 'changed', NULL), 'added'),
                IF(was_there, fields, slice(fields, 1, 0)), IF(was_there, old.output_mw, NULL), output_mw,
            next_at, scraped_at, IF(stays, NULL, 'removed'), slice(fields, 1, 0), output_mw, NULL
        ) AS (scraped_at, previous_at, change_type, changed_fields, old_mw, new_mw)
    """
    runs = broadcast_if_small(numbered_runs(history))
    return (
        _observations_with_run_flags(
            _repartition_by_plant(history, TRACKED_COLUMNS), runs, TRACKED_COLUMNS
        )
        .withColumn("old", _previous_value(struct(*TRACKED_COLUMNS)))
        .withColumn("fields", F.expr(f"array_compact(array({changed_fields_sql}))"))
        .selectExpr(*PLANT, events_sql)
        .dropna(subset=["scraped_at", "previous_at", "change_type"])
        .selectExpr(*RUN, "* EXCEPT (area, scraped_at)")
    )


def plant_versions(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions: one row and validity period per sequence of consecutive runs listing a plant unchanged."""
    tracked_values = struct(*TRACKED_COLUMNS)
    runs = broadcast_if_small(numbered_runs(history))
    return (
        _observations_with_run_flags(
            _repartition_by_plant(history, TRACKED_COLUMNS), runs, TRACKED_COLUMNS
        )
        .withColumn(
            "starts",
            ~(
                col("was_there")
                & _previous_value(tracked_values).eqNullSafe(tracked_values)
            ),
        )
        .withColumn("ends", lead("starts", default=True).over(_plant_window()))
        # Only a version's first and last observations are needed. Grouping by version would require another sort.
        .filter("starts OR ends")
        .withColumns(
            {
                "version_no": count_if("starts")
                .over(cumulative_frame(_plant_window()))
                .cast("int"),
                "valid_to": when(col("ends"), col("next_at")).otherwise(
                    lead("next_at").over(_plant_window())
                ),
            }
        )
        .filter("starts")
        .selectExpr(
            *PLANT,
            "version_no",
            *TRACKED_COLUMNS,
            "scraped_at AS valid_from",
            "valid_to",
        )
    )


def capacity_bridge(history: DataFrame) -> DataFrame:
    """Break down each run's change from opening to closing capacity into added, removed, uprated and derated MW."""
    runs = broadcast_if_small(numbered_runs(history))
    metric_exprs = {
        "closing_mw": "output_mw",
        "added_mw": "IF(was_there, 0, output_mw)",
        "leaving_mw": "IF(stays, 0, output_mw)",
        "uprated_mw": "IF(was_there, greatest(output_mw - old_mw, 0), 0)",
        "derated_mw": "IF(was_there, greatest(old_mw - output_mw, 0), 0)",
    }
    run_totals = (
        _observations_with_run_flags(
            history.fillna({"output_mw": 0.0}), runs, ["output_mw"]
        )
        .withColumn("old_mw", _previous_value("output_mw"))
        .groupBy(*RUN)
        .agg(*(total(F.expr(expr)).alias(name) for name, expr in metric_exprs.items()))
    )
    area_window = ordered_window(["area"], "scraped_at")
    return (
        runs.join(run_totals, RUN, "left")
        .fillna(0.0, list(metric_exprs))
        .withColumn("opening_mw", lag("closing_mw").over(area_window))
        .withColumn("removed_mw", lag("leaving_mw").over(area_window))
        .filter("opening_mw IS NOT NULL")
        .select(
            *RUN,
            "opening_mw",
            "added_mw",
            "removed_mw",
            "uprated_mw",
            "derated_mw",
            "closing_mw",
        )
    )


def plant_absences(history: DataFrame) -> DataFrame:
    """Find each gap of consecutive runs missing a previously listed plant. `returned_at` is null if it is still missing."""
    runs = broadcast_if_small(
        numbered_runs(history).withColumn(
            "n_runs", F.expr("max(run_no) OVER (PARTITION BY area)")
        )
    )
    return (
        plant_observations(history, [])
        .join(runs, RUN)
        .withColumn("next", lead(struct("run_no", "scraped_at")).over(_plant_window()))
        .selectExpr(
            *PLANT,
            "scraped_at AS last_seen",
            "coalesce(next.run_no - 1, n_runs) - run_no AS missed_runs",
            "next.scraped_at AS returned_at",
        )
        .filter("missed_runs > 0")
    )


def fuel_switches(history: DataFrame) -> DataFrame:
    """Count fuel switches between consecutive observations per fuel pair, with the plant count and capacity involved."""
    fuel_pair_keys = ["from_fuel", "to_fuel"]
    return (
        with_fuel(plant_observations(history, ["source", "output_mw"]))
        .withColumns({"from_fuel": _previous_value("fuel"), "to_fuel": col("fuel")})
        .filter("from_fuel != to_fuel")
        .groupBy(*PLANT, *fuel_pair_keys)
        .agg(F.expr("count(*) AS n_switches"), total("output_mw").alias("mw"))
        .groupBy(*fuel_pair_keys)
        .agg(
            F.expr("sum(n_switches) AS n_switches"),
            F.expr("count(*) AS n_plants"),
            total("mw").alias("total_mw"),
        )
    )


def capacity_changes(history: DataFrame) -> DataFrame:
    """Count the changes in each plant's non-null capacity and return the latest one. Includes unchanged plants."""
    last_known_mw = lag(
        last("output_mw", ignorenulls=True).over(cumulative_frame(_plant_window()))
    ).over(_plant_window())
    change_sql = "IF(output_mw != old_mw, struct(scraped_at AS changed_at, old_mw, output_mw AS new_mw), NULL) AS change"
    return (
        plant_observations(history, ["output_mw"])
        .withColumn("old_mw", last_known_mw)
        .selectExpr(*PLANT, change_sql)
        .groupBy(*PLANT)
        .agg(F.count("change").alias("n_changes"), F.max("change").alias("latest"))
        .select(*PLANT, "n_changes", "latest.*")
    )


def run_capacity(history: DataFrame) -> DataFrame:
    """Return the total `capacity_mw` of each run, including rows without a `plant_url`."""
    return installed_capacity(drop_redelivered_rows(history, [*RUN, "output_mw"]), RUN)


def merit_order_history(
    history: DataFrame, costs: CostTable = DEFAULT_COSTS
) -> DataFrame:
    """Build the supply curve of each run, by marginal cost."""
    return capacity_by_cost(
        drop_redelivered_rows(
            get_generating_plants(history, costs), [*RUN, "marginal_cost", "output_mw"]
        ),
        RUN,
    )


def short_run_check(
    history: DataFrame, n_baseline_runs: int = 3, min_baseline_ratio: float = 0.5
) -> DataFrame:
    """Flag runs whose row count is below `min_baseline_ratio` times the rolling average of the preceding runs."""
    baseline_window = ordered_window(["area"], "scraped_at").rowsBetween(
        -n_baseline_runs, -1
    )
    return (
        drop_redelivered_rows(history, [*RUN, "output_mw"])
        .groupBy(*RUN)
        .agg(F.count("*").alias("n_rows"), F.count("output_mw").alias("n_valid"))
        .withColumn("baseline_rows", avg("n_rows").over(baseline_window))
        .withColumn(
            "is_short",
            F.expr(f"(n_rows < baseline_rows * {min_baseline_ratio}D) IS TRUE"),
        )
    )


def capacity_trend(history: DataFrame) -> DataFrame:
    """Compute month-end plant count and capacity per area and fuel, forward-filling months that have no run."""
    totals = checkpoint(
        drop_redelivered_rows(with_fuel(history), [*RUN, "fuel", "output_mw"])
        .groupBy(*RUN, "fuel")
        .agg(F.count("*").alias("n_plants"), total("output_mw").alias("total_mw"))
        .withColumn("month", month_start("scraped_at"))
    )
    fill_end_month = coalesce(
        add_months(lead("month").over(ordered_window(["area"], "month")), -1),
        "last_month",
    )
    calendar = (
        totals.groupBy("area", "month")
        .agg(F.max("scraped_at").alias("scraped_at"))
        .withColumn("last_month", totals.select(F.max("month")).scalar())
        .withColumn("until", fill_end_month)
        .selectExpr(
            *RUN, "explode(sequence(month, until, INTERVAL 1 MONTH)) AS month_start"
        )
    )
    previous_month_mw = lag("total_mw").over(
        ordered_window(["area", "fuel"], "month_start")
    )
    return (
        calendar.join(totals.select("area", "fuel").distinct(), "area")
        .join(totals, [*RUN, "fuel"], "left")
        .select("area", "fuel", "month_start", "scraped_at", "n_plants", "total_mw")
        .fillna(0)
        .withColumn("change_mw", round_mw(col("total_mw") - previous_month_mw))
    )
