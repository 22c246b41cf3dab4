"""End-to-end scrape pipeline: turn stored pages into full, valid and summary snapshots for each crawl run."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from plantstack.functions.columns import typed_literal
from plantstack.functions.numeric import total
from plantstack.operators.clean import clean_nested_records
from plantstack.operators.extract import table_to_records
from plantstack.operators.quality import filter_valid_rows
from plantstack.operators.stack import round_summary
from plantstack.session import run_concurrently
from plantstack.sources.folders import Location
from plantstack.sources.outputs import BatchTable
from plantstack.sources.pages import parse_pages
from plantstack.sources.scratch import checkpoint, materialize
from plantstack.sources.snapshots import (
    stamp_of,
    summary_in_file_order,
    write_snapshots_by_stamp,
)

log = logging.getLogger(__name__)

# Maximum number of runs published in one batch. Remaining runs are handled in later passes.
RUNS_PER_PASS = 1000

_LEDGER_SCHEMA = "stamp string, parsed bigint, failed bigint, n_sources bigint, total_mw double, stack_mw double"


def clean_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into cleaned plant records with their crawl run's `stamp`, treating each page as one scrape."""
    parsed = parse_pages(
        pages.withColumn("stamp", stamp_of("run_at")), keep=["stamp", "area", "page_id"]
    )
    return clean_nested_records(table_to_records(parsed))


def _totals_by_source(plants: DataFrame) -> DataFrame:
    totals = plants.groupBy("stamp", "source").agg(
        expr("count(*) AS n_rows"),
        expr("count(output_mw) AS plant_count"),
        total("output_mw").alias("total_mw"),
    )
    return totals.withColumn("in_stack", expr("source IS NOT NULL AND plant_count > 0"))


def _totals_by_run(source_totals: DataFrame) -> DataFrame:
    return source_totals.groupBy("stamp").agg(
        expr("sum(plant_count) AS parsed"),
        expr("sum(n_rows - plant_count) AS failed"),
        expr("count_if(in_stack) AS n_sources"),
        total("total_mw").alias("total_mw"),
        total(expr("IF(in_stack, total_mw, 0)")).alias("stack_mw"),
    )


def filter_pages_by_run(pages: DataFrame, run_times: Sequence[str]) -> DataFrame:
    """Filter pages to the given `run_at` values, using a predicate that is pushed down to the scan."""
    return pages.filter(
        col("run_at").isin(
            [lit(run_time).cast("timestamp_ntz") for run_time in run_times]
        )
    )


def _find_pending_runs(pages: DataFrame, ledger: BatchTable) -> dict[str, list[str]]:
    """Map the oldest stamps missing from the ledger to their `run_at` values. Reads only `run_at` from `pages`."""
    runs = (
        pages.select("run_at")
        .dropna()
        .distinct()
        .withColumn("stamp", stamp_of("run_at"))
    )
    pending = runs.join(ledger.read(), "stamp", "left_anti").groupBy("stamp")
    return dict(
        pending.agg(expr("collect_list(string(run_at))"))
        .orderBy("stamp")
        .take(RUNS_PER_PASS)
    )


def _publish_runs(
    pages: DataFrame, folder: Location, name_prefix: str
) -> dict[str, dict]:
    """Write any missing snapshots for the runs in `pages`, and return the totals of each non-empty run by stamp."""
    plants = materialize(clean_pages(pages))
    source_totals = checkpoint(_totals_by_source(plants))
    run_stats = {
        run.stamp: run.asDict() for run in _totals_by_run(source_totals).collect()
    }

    sorted_plants = plants.sortWithinPartitions("stamp", "page_id", "row_no")
    summaries = summary_in_file_order(
        round_summary(source_totals.filter("in_stack"), ["stamp"]), ["stamp"]
    )
    summary_stamps = [stamp for stamp, stats in run_stats.items() if stats["n_sources"]]
    run_concurrently(
        pages.sparkSession,
        [
            lambda: write_snapshots_by_stamp(
                sorted_plants, folder, "full", list(run_stats), name_prefix, run_stats
            ),
            lambda: write_snapshots_by_stamp(
                filter_valid_rows(sorted_plants),
                folder,
                "valid",
                list(run_stats),
                name_prefix,
            ),
            lambda: write_snapshots_by_stamp(
                summaries, folder, "stack", summary_stamps, name_prefix
            ),
        ],
    )
    for stamp in sorted(run_stats):
        log.info(
            "Run %(stamp)s: %(parsed)d capacities parsed, %(failed)d failed",
            run_stats[stamp],
        )
    return run_stats


def publish_snapshot(pages: DataFrame, root: str, name_prefix: str = "") -> DataFrame:
    """Publish snapshots under `root` for each `run_at`, and return each snapshot's row count and total capacity.

    Runs with no records are skipped, and runs with no capacities get no summary. Each run's parsed and failed counts
    are logged and stored with its full snapshot. Each page is parsed once, and only aggregates are shuffled.

    Completed runs are recorded in the `_runs` table and their pages are not reprocessed. The job is therefore
    idempotent and can resume after an interruption, but a run should only be published once its crawl has finished.
    """
    spark = pages.sparkSession
    folder = Location(pages.sparkSession, root)
    ledger = BatchTable(folder / f"_runs/{name_prefix}totals", _LEDGER_SCHEMA)
    while pending := _find_pending_runs(pages, ledger):
        run_times = [
            run_time
            for stamp_run_times in pending.values()
            for run_time in stamp_run_times
        ]
        run_stats = _publish_runs(
            filter_pages_by_run(pages, run_times), folder, name_prefix
        )
        entries = [run_stats.get(stamp, {"stamp": stamp}) for stamp in pending]
        ledger.append(
            spark.tvf.inline(typed_literal(entries, f"array<struct<{_LEDGER_SCHEMA}>>"))
        )
        if len(pending) < RUNS_PER_PASS:
            break

    stamps = pages.select(stamp_of("run_at").alias("stamp")).distinct()
    runs = ledger.read().filter("parsed IS NOT NULL").join(stamps, "stamp", "left_semi")
    unpivot_expr = "stack(3, 'full', parsed + failed, total_mw, 'valid', parsed, total_mw, 'stack', n_sources, stack_mw)"
    return runs.selectExpr(
        "stamp", f"{unpivot_expr} AS (kind, n_rows, total_mw)"
    ).filter("kind != 'stack' OR n_rows > 0")
