"""Lossless reading and writing of well-formed CSV, including the prepared format read by the model jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from propensity.functions.values import sql_name
from propensity.schema import NULL_MARKER, PREPARED_FIELDS, SESSIONS
from propensity.sources.folders import Folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Strings may contain line breaks, so the files are not splittable; this limit keeps each one near 100 MB.
_ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, folder: Folder, name: str, null_marker: str = NULL_MARKER
) -> None:
    """Write ``df`` to the CSV directory ``name`` with a header in every file, overwriting existing output."""
    options = {
        "nullValue": null_marker,
        "lineSep": "\n",
        "maxRecordsPerFile": _ROWS_PER_FILE,
    }
    folder.writer(name, df).format("csv").options(**options, **_CSV_OPTIONS).save()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    null_marker: str = NULL_MARKER,
    line_end: str | None = "\n",
) -> DataFrame:
    """Read CSV files with headers. The schema and line separator are each inferred when passed as None.

    A header or value that does not match the schema fails the job. Use ``propensity.sources.exports``
    for files that may contain malformed lines.
    """
    options = {
        "nullValue": null_marker,
        "inferSchema": schema is None,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.options(**options, **_CSV_OPTIONS).csv(
        path, schema, multiLine=True, lineSep=line_end
    )


def write_prepared(
    sessions: DataFrame, folder: Folder, name: str = "prepared"
) -> DataFrame:
    """Write sessions in the prepared CSV format and return a DataFrame that reads the written files.

    Booleans are written as 1 and 0; missing values and empty strings are written as the null marker.
    """

    def build_column_expr(column: str, dtype: str) -> str:
        value_expr = (
            f"nullif({sql_name(column)}, '')"
            if dtype == "string"
            else f"CAST({sql_name(column)} AS {dtype})"
        )
        return f"if({SESSIONS.sql_is_present(column)}, {value_expr}, NULL) AS {sql_name(column)}"

    write_csv(
        sessions.selectExpr(
            *[
                build_column_expr(column, dtype)
                for column, dtype in PREPARED_FIELDS.items()
            ]
        ),
        folder,
        name,
    )
    return read_prepared(sessions.sparkSession, folder.path(name))


def read_prepared(spark: SparkSession, path: str) -> DataFrame:
    """Read files in the prepared CSV format."""
    return read_csv(
        spark,
        path,
        ", ".join(f"{name} {dtype}" for name, dtype in PREPARED_FIELDS.items()),
    )
