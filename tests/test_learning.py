import math
from collections import Counter
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from plantstack.learning import column_roles, crossfit, plants, segments
from plantstack.plans import predictions
from plantstack.sources.outputs import load_report, load_table
from plantstack.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_same_rows,
    check_data_dirs,
    collect_rows,
    read_table_rows,
)


def _model_and_baseline_errors(pairs):
    """Return the misclassification counts of the model and of a majority-class baseline."""
    majority_count = max(Counter(label for label, _ in pairs).values())
    return sum(label != pred for label, pred in pairs), len(pairs) - majority_count


def test_fuel_prediction_beats_majority_class_baseline(spark, sample_dir, tmp_path):
    predicted = collect_rows(predictions.predict_fuel(spark, sample_dir, str(tmp_path)))
    examples = [(label, pred) for _, label, pred in predicted if label]
    errors, baseline = _model_and_baseline_errors(examples)
    assert errors <= 0.2 * baseline
    assert {pred for *_, pred in predicted} <= {label for label, _ in examples}
    expected_report = (
        len(examples),
        1 - errors / len(examples),
        1 - baseline / len(examples),
    )
    assert_same_rows(load_table(spark, f"{tmp_path}/fuel_accuracy"), [expected_report])
    assert_same_rows(
        plants.predict_fuel(read_table(spark, sample_dir, "plants").repartition(3)),
        predicted,
    )


def test_models_handle_high_cardinality_fuels_and_operators(frame):
    rows = [
        {
            "row_id": n,
            "area": "North",
            "operator": f"op {n % 1500}",
            "source": f"fuel {n % 100}",
            "output_mw": mw,
        }
        for n, mw in enumerate([1.0, 10.0, 100.0] * 6000)
    ]
    plants_df = frame(SCHEMAS["plants"], rows)
    errors, baseline = _model_and_baseline_errors(
        [row[1:] for row in plants.predict_fuel(plants_df).collect()]
    )
    assert errors <= 0.15 * baseline
    capacity_metrics = plants.capacity_error(plants.predict_capacity(plants_df)).first()
    assert capacity_metrics.error <= 0.5 * capacity_metrics.baseline_error


def test_hydro_type_prediction_beats_majority_class_baseline(
    spark, sample_dir, tmp_path
):
    predicted = collect_rows(
        predictions.predict_hydro_type(spark, sample_dir, str(tmp_path))
    )
    errors, baseline = _model_and_baseline_errors(
        [(label, pred) for _, label, pred in predicted if label != "unknown_hydro"]
    )
    assert errors <= 0.5 * baseline
    assert {pred for *_, pred in predicted} == {
        "run_of_river",
        "reservoir",
        "pumped_storage",
    }
    report = load_table(spark, f"{tmp_path}/hydro_type_accuracy").first()
    assert report.accuracy == pytest.approx(1 - errors / report.n_examples)


def test_capacity_prediction_beats_median_baseline(spark, sample_dir, tmp_path):
    predicted = collect_rows(
        predictions.predict_capacity(spark, sample_dir, str(tmp_path))
    )
    examples = [(mw, pred) for _, mw, pred in predicted if mw]
    median_mw = median(mw for mw, _ in examples)
    error = fmean(abs(math.log(pred / mw)) for mw, pred in examples)
    baseline = fmean(abs(math.log(median_mw / mw)) for mw, _ in examples)
    assert error <= 0.65 * baseline
    assert all(0 < pred < math.inf for *_, pred in predicted)
    report = load_table(spark, f"{tmp_path}/capacity_error").first()
    assert (report.error, report.baseline_error) == pytest.approx(
        (error, baseline), rel=1e-3
    )
    rerun_df = plants.predict_capacity(
        read_table(spark, sample_dir, "plants").repartition(3)
    )
    assert sorted(collect_rows(rerun_df)) == sorted(predicted)


@pytest.mark.parametrize(
    ("predict", "column", "values"),
    [
        (plants.predict_fuel, "source", ["fusion", None]),
        (plants.predict_capacity, "output_mw", [1e6, 0.001]),
        (plants.predict_hydro_type, "method", ["water-storage", "run-of-the-river"]),
    ],
)
def test_no_label_leakage_from_listings_of_same_plant(
    spark, odd_dir, predict, column, values
):
    plants_df = read_table(spark, odd_dir, "plants")
    target_ids = {
        plant["row_id"]
        for plant in read_table_rows(odd_dir, "plants")
        if plant["plant_url"] == "u/hot"
    }

    def predict_with_label(value):
        relabeled_df = plants_df.withColumn(
            column, when(col("plant_url") == "u/hot", value).otherwise(col(column))
        )
        return [
            (row_id, pred)
            for row_id, _, pred in predict(relabeled_df).collect()
            if row_id in target_ids
        ]

    assert_same_rows(*map(predict_with_label, values))


def test_predictions_are_null_only_without_training_data(frame):
    def classify_rows(*rows):
        examples_df = frame("group bigint, label string, tokens array<string>", rows)
        return dict(
            crossfit.classify(examples_df).select("label", "prediction").collect()
        )

    assert classify_rows((0, "a", []), (crossfit.N_FOLDS, "b", [])) == {
        "a": "b",
        "b": "a",
    }
    assert classify_rows((0, "a", []), (crossfit.N_FOLDS, None, [])) == {
        "a": None,
        None: "a",
    }


@pytest.mark.parametrize(
    "job",
    [
        predictions.predict_fuel,
        predictions.predict_capacity,
        predictions.predict_hydro_type,
        predictions.operator_segments,
        predictions.learn_column_roles,
    ],
)
def test_jobs_handle_edge_case_and_empty_tables(spark, odd_dir, empty_dir, job):
    def check(data_dir):
        assert job(spark, data_dir).isEmpty() == (data_dir == empty_dir)

    check_data_dirs(spark, [odd_dir, empty_dir], check)


def test_segments_explain_most_of_the_variance(spark, sample_dir, tmp_path):
    operators = collect_rows(
        predictions.operator_segments(spark, sample_dir, str(tmp_path))
    )
    shares = np.array([row[1:7] for row in operators])
    labels = np.array([row[7] for row in operators])
    assert np.allclose(shares.sum(axis=1), 1) and set(labels) == set(range(6))
    inertia = sum(
        shares[labels == n].var(axis=0).sum() * (labels == n).sum() for n in range(6)
    )
    assert inertia <= 0.15 * shares.var(axis=0).sum() * len(shares)
    profiles = [
        (n, int((labels == n).sum()), *shares[labels == n].mean(axis=0).tolist())
        for n in range(6)
    ]
    assert_same_rows(load_table(spark, f"{tmp_path}/segment_profiles"), profiles)
    rerun = segments.operator_segments(
        read_table(spark, sample_dir, "plants").repartition(5)
    )
    assert_same_rows(rerun.operators, operators)
    assert load_report(spark, f"{tmp_path}/segment_profiles") == {
        "n_passes": rerun.n_passes
    }


def test_empty_clusters_for_absent_fuels_are_reused(frame):
    hydro_shares = {
        f"op {n}": share for n, share in enumerate([0.0, 0.3, 0.6, 0.8, 1.0] * 3)
    }
    rows = [
        (name, *fuel_mw)
        for name, share in hydro_shares.items()
        for fuel_mw in (("hydro", share), ("wind", 1 - share))
    ]
    operators_df, _ = segments.operator_segments(
        frame("operator string, source string, output_mw double", rows)
    )
    results = operators_df.collect()
    assert (
        len({row.segment for row in results})
        == len({(row.hydro_share, row.segment) for row in results})
        == 5
    )


def test_learned_roles_correct_rule_misclassifications(frame):
    def make_values(n, name):
        return [
            name,
            f"{n + 1}.5 MW",
            ["hydro", "solar"][n % 2],
            ["water-storage", "photovoltaic"][n % 2],
        ]

    header = ["Name", "Output", "Source", "Method"]
    labeled = [
        (n, n // 4, "North", header, make_values(n, "Alder Falls Station"))
        for n in range(80)
    ]
    adversarial = [
        (
            100 + n,
            99,
            "North",
            ["col_0", "col_3", "col_4", "col_5"],
            make_values(n, "Unit 2 West"),
        )
        for n in range(4)
    ]
    blank = [(200, 98, "North", ["col_0"], [" "])]
    roles_df = column_roles.learn_column_roles(
        frame(SCHEMAS["raw_records"], labeled + adversarial + blank)
    )
    flagged_df = roles_df.filter("rules_disagree OR learned_role IS NULL")
    assert_same_rows(
        flagged_df.select("scrape_id", "field_name", "rule_role", "learned_role"),
        [
            (99, "col_3", "source", "capacity"),
            (99, "col_4", "method", "source"),
            (99, "col_5", "other", "method"),
            (98, "col_0", "name", None),
        ],
    )


def test_learned_roles_match_held_out_headers(spark, sample_dir, tmp_path):
    predictions.learn_column_roles(spark, sample_dir, str(tmp_path))
    report = load_report(spark, f"{tmp_path}/column_roles")
    assert report["held_out_accuracy"] >= 0.97 and report["n_disagreements"] > 0
