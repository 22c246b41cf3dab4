"""Monitor a stream of meter readings for periods in which demand approaches installed capacity."""

from pyspark.sql import DataFrame

from plantstack.operators.dispatch import (
    deduplicate_readings,
    installed_capacity,
    sum_readings,
    tight_spells,
)
from plantstack.sources.folders import Location
from plantstack.sources.outputs import BatchTable, VersionedTable
from plantstack.sources.scratch import checkpoint
from plantstack.streaming import batches


class TightSupplyMonitor(batches.BatchConsumer):
    """Maintains each area's hourly `demand` and the periods (`spells`) when it exceeds `threshold` times capacity.

    Each batch adds its new readings to the stored demand. The periods are then recomputed from the full demand table,
    so a late reading can extend or merge periods, or retract them if it is negative.
    """

    def __init__(self, folder: Location, plants: DataFrame, threshold: float = 0.9):
        super().__init__(folder, "tight_supply")
        self.capacity = checkpoint(installed_capacity(plants))
        self.threshold = threshold
        self.readings = BatchTable(
            folder / "readings",
            "meter_id bigint, area string, hour_at timestamp_ntz, load_mw double, month date",
        )
        self.demand = VersionedTable(
            folder / "demand", "area string, hour_at timestamp_ntz, demand_mw double"
        )
        self.spells = VersionedTable(
            folder / "tight_spells",
            "area string, first_hour timestamp_ntz, last_hour timestamp_ntz, n_hours bigint, peak_mw double, "
            "capacity_mw double",
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        readings_df = deduplicate_readings(df)
        new_df = batches.append_new_rows(
            self.readings, batch_id, readings_df, ["meter_id", "hour_at"], "hour_at"
        )
        loads_df = new_df.select("area", "hour_at", "load_mw").union(
            self.demand.read(before=batch_id)
        )
        demand_df = self.demand.write(sum_readings(loads_df), batch_id)
        self.spells.write(
            tight_spells(demand_df, self.capacity, self.threshold), batch_id
        )

    def read(self) -> DataFrame:
        return self.spells.read()
