import re
from decimal import Decimal

from plantstack.operators.explore import saved_search_counts
from plantstack.operators.quality import TEXT_COLUMNS
from plantstack.plans import listings
from plantstack.sources.tables import SCHEMAS
from tests.support import assert_same_rows, assert_job_matches_reference


def _expected_match_counts(plants, searches):
    texts = {
        plant["row_id"]: {name: plant[name] for name in TEXT_COLUMNS}
        for plant in plants
    }
    for plant in plants:
        mw = plant["output_mw"]
        texts[plant["row_id"]]["output_mw"] = (
            None if mw is None else format(Decimal(repr(mw)), "f")
        )

    for search_id, term, column in (search.values() for search in searches):
        try:
            pattern = re.compile(term, re.IGNORECASE) if term else None
        except re.error:
            pattern = None
        if pattern is None:
            yield search_id, "invalid" if term else "empty", len(plants), None, None
            continue
        search_values = {
            row_id: [row[column]] if column in row else row.values()
            for row_id, row in texts.items()
        }
        matched_ids = [
            key
            for key, row in search_values.items()
            if any(pattern.search(text) for text in row if text is not None)
        ]
        yield search_id, "ok", len(plants), len(matched_ids), min(
            matched_ids, default=None
        )


def test_saved_search_counts_match_python_regex(spark, data_dirs):
    assert_job_matches_reference(
        spark,
        data_dirs,
        listings.saved_search_counts,
        _expected_match_counts,
        "plants",
        "saved_searches",
    )


def test_search_is_case_insensitive_for_unicode(frame):
    names = [
        "ZÜRICH",
        "Σταθμός",
        "ΣΤΑΘΜΌΣ",
        "Каскад",
        "\u212aelvin",
        "Waſſer",
        "İZMİR",
        "plain",
    ]
    null_fields = dict.fromkeys([*TEXT_COLUMNS, "output_mw"])
    plants = [
        {**null_fields, "row_id": n, "name": name} for n, name in enumerate(names)
    ]
    terms = ["zürich", "σταθμόσ", "КАС", "kelvin", "WASSER", "izmir", "PLAIN"]
    searches = [
        {"search_id": n, "term": term, "column_name": None}
        for n, term in enumerate(terms)
    ]
    counts = saved_search_counts(
        frame(SCHEMAS["plants"], plants), frame(SCHEMAS["saved_searches"], searches)
    )
    assert_same_rows(counts, _expected_match_counts(plants, searches))


def test_searches_are_reported_when_plants_table_is_empty(frame):
    searches = frame(SCHEMAS["saved_searches"], [(1, "a", None), (2, "(", None)])
    counts = saved_search_counts(frame(SCHEMAS["plants"], []), searches)
    assert_same_rows(counts, [(1, "ok", 0, 0, None), (2, "invalid", 0, None, None)])


def test_handles_large_number_of_searches(frame):
    searches = frame(
        SCHEMAS["saved_searches"], [(n, f"^{n % 7}$", "name") for n in range(2001)]
    )
    counts = saved_search_counts(
        frame(SCHEMAS["plants"], [{"row_id": 9, "name": "3"}]), searches
    )
    assert_same_rows(
        counts,
        [
            (n, "ok", 1, 1, 9) if n % 7 == 3 else (n, "ok", 1, 0, None)
            for n in range(2001)
        ],
    )
