"""Machine learning jobs. Each writes its results along with evaluation metrics or diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, first

from plantstack.learning import column_roles, plants, segments
from plantstack.sources.folders import Location
from plantstack.sources.outputs import VersionedTable, resolve_output_folder, save_table
from plantstack.sources.tables import read_table


def _read_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plants")


def _report(metrics_df: DataFrame, folder: Location) -> None:
    """Save and log a single-row metrics DataFrame."""
    save_table(
        metrics_df,
        folder,
        *(first(column).alias(column) for column in metrics_df.columns)
    )


def predict_fuel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each plant's fuel from its other fields so plants with no source can be placed in the stack."""
    output_folder = resolve_output_folder(spark, output_dir)
    predictions_df = save_table(
        plants.predict_fuel(_read_plants(spark, data_dir)),
        output_folder / "predicted_fuels",
    )
    _report(plants.fuel_accuracy(predictions_df), output_folder / "fuel_accuracy")
    return predictions_df


def predict_capacity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict plant capacity from fuel, method and name to impute missing values."""
    output_folder = resolve_output_folder(spark, output_dir)
    predictions_df = save_table(
        plants.predict_capacity(_read_plants(spark, data_dir)),
        output_folder / "predicted_capacities",
    )
    _report(plants.capacity_error(predictions_df), output_folder / "capacity_error")
    return predictions_df


def predict_hydro_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the hydro type where it cannot be derived from the method, for more accurate pricing."""
    output_folder = resolve_output_folder(spark, output_dir)
    predictions_df = save_table(
        plants.predict_hydro_type(_read_plants(spark, data_dir)),
        output_folder / "predicted_hydro_types",
    )
    _report(
        plants.hydro_type_accuracy(predictions_df),
        output_folder / "hydro_type_accuracy",
    )
    return predictions_df


def operator_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster operators by the fuel mix of their capacity and write segment summaries to `segment_profiles`."""
    operators_df, n_iterations = segments.operator_segments(
        _read_plants(spark, data_dir)
    )
    profiles_table = VersionedTable(
        resolve_output_folder(spark, output_dir) / "segment_profiles"
    )
    profiles_table.write(
        segments.segment_profiles(operators_df), notes={"n_passes": n_iterations}
    )
    return operators_df


def learn_column_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each raw field's role from its values and flag disagreements with the rule-based detection."""
    return save_table(
        column_roles.learn_column_roles(read_table(spark, data_dir, "raw_records")),
        resolve_output_folder(spark, output_dir) / "column_roles",
        expr("avg(int(learned_role = header_role)) AS held_out_accuracy"),
        expr("count_if(rules_disagree) AS n_disagreements"),
    )
