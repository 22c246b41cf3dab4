"""Property-based tests. Each example is a whole table because Spark job overhead outweighs the per-row cost."""

from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantstack.operators import merit
from tests.odd_tables import CAPACITIES, METHODS, SOURCES
from tests.support import collect_rows

AREAS = ["North", "South"]
PLANTS_SCHEMA = (
    "row_id bigint, area string, source string, method string, output_mw double"
)

plant_lists = st.lists(
    st.tuples(*map(st.sampled_from, [AREAS, SOURCES, METHODS, CAPACITIES])), min_size=30
).map(lambda plants: [(row_id, *plant) for row_id, plant in enumerate(plants)])
few_examples = settings(max_examples=3, deadline=None, derandomize=True)


@pytest.mark.parametrize("operator", [merit.merit_order])
@few_examples
@given(rows=plant_lists)
def test_grouped_result_matches_per_group_runs_after_repartition(frame, operator, rows):
    plants = frame(PLANTS_SCHEMA, rows)
    expected = [
        (area, *row)
        for area in AREAS
        for row in collect_rows(operator(plants.filter(plants.area == area)))
    ]
    assert sorted(collect_rows(operator(plants.repartition(5), by=["area"]))) == sorted(
        expected
    )
