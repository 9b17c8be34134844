"""Input table readers. A *source* is a folder that contains each table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from propensity.models.linear import LinearModel, linear_models_from_table
from propensity.models.trees import Forest
from propensity.schema import SESSIONS
from propensity.sources.csv_files import read_prepared
from propensity.sources.exports import read_csv_lines
from propensity.sources.folders import Folder


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the table ``name`` from a source folder."""
    return Folder(spark, source).read(f"{name}.parquet")


def read_sessions(
    spark: SparkSession, source: str, require_label: bool = True
) -> DataFrame:
    """Read sessions from a source folder, a prepared CSV folder or a Parquet table, and validate their schema.

    If ``require_label`` is False, a missing label or weight column is added and filled with nulls.
    """
    folder = Folder(spark, source)
    if folder.count("web_sessions.parquet"):
        sessions = read_table(spark, source, "web_sessions")
    elif _contains_csv(folder):
        boolean_casts = {
            name: col(name).cast("boolean")
            for name in (*SESSIONS.flags, SESSIONS.label)
        }
        sessions = read_prepared(spark, source).withColumns(boolean_casts)
    else:
        sessions = spark.read.parquet(source)
    optional_fields = (
        {} if require_label else {SESSIONS.label: "boolean", SESSIONS.weight: "double"}
    )
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in optional_fields.items()
        if name not in sessions.columns
    }
    return SESSIONS.check(sessions.withColumns(missing_columns))


def read_complete_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Read the sessions that have a label and no missing predictors."""
    return read_sessions(spark, source).filter(SESSIONS.complete())


def read_export_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read export lines from a source folder, raw CSV files or a Parquet table of lines."""
    folder = Folder(spark, source)
    if folder.count("export_lines.parquet"):
        return read_table(spark, source, "export_lines")
    return (
        read_csv_lines(spark, source)
        if _contains_csv(folder)
        else spark.read.parquet(source)
    )


def read_linear_models(
    spark: SparkSession, source: str, models: str | None = None
) -> dict[str, LinearModel]:
    """Load all linear models from the table at the path ``models`` if given, else from the source's term table."""
    return linear_models_from_table(
        spark.read.parquet(models)
        if models
        else read_table(spark, source, "linear_terms")
    )


def read_stored_trees(
    spark: SparkSession, source: str, model_name: str, models: str | None = None
) -> Forest:
    """Load a tree or forest from the table at the path ``models`` if given, else from the source's node table."""
    nodes = (
        spark.read.parquet(models)
        if models
        else read_table(spark, source, "tree_nodes")
    )
    return Forest.from_table(nodes, SESSIONS, model_name)


def _contains_csv(folder: Folder) -> bool:
    return (
        folder.root.lower().endswith((".csv", ".csv.gz"))
        or folder.count("*.{csv,CSV,csv.gz}") > 0
    )
