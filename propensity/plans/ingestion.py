"""Ingestion jobs that parse, merge and prepare session tables from raw CSV exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from propensity.operators.cleaning import find_low_weight_rows, count_missing
from propensity.operators.robust import fit_robust
from propensity.operators.rows import union_with_origin, get_latest_rows, upsert
from propensity.runtime import (
    cached,
    run_concurrently,
    checkpoint_dataframe,
    ensure_parallelism,
)
from propensity.schema import (
    EXPORT_FIELDS,
    FIELDS_WITHOUT_IDS,
    PREPARED_FIELDS,
    ROBUST_PREDICTORS,
    SESSIONS,
)
from propensity.sources import exports
from propensity.sources.csv_files import write_prepared
from propensity.sources.folders import Folder, resolve_output_folder
from propensity.sources.tables import read_export_lines, read_sessions
from propensity.sources.versions import VersionedTable


def _read_parsed_lines(
    spark: SparkSession, source: str, fields: Mapping[str, str] = EXPORT_FIELDS
) -> DataFrame:
    return exports.parse_lines(
        ensure_parallelism(read_export_lines(spark, source), "line_id"), fields
    )


def csv_scan(spark: SparkSession, source: str) -> DataFrame:
    """Parse the raw exports into typed session records, keeping duplicates and skipping invalid lines."""
    return exports.records(_read_parsed_lines(spark, source))


def csv_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the rejected export lines and write them, with their raw text, to ``quarantine``."""
    folder = resolve_output_folder(spark, output, "csv_rejects")
    return folder.write(
        "quarantine", exports.rejects(_read_parsed_lines(spark, source))
    ).drop("raw_line")


def csv_infer_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer each field's type per export file to detect silent schema drift."""
    return exports.infer_types(
        ensure_parallelism(read_export_lines(spark, source), "line_id")
    )


def csv_sink(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write all sessions to the ``prepared`` CSV folder and return the data read back from it."""
    return write_prepared(
        read_sessions(spark, source), resolve_output_folder(spark, output, "csv_sink")
    )


def append_exports(spark: SparkSession, source: str) -> DataFrame:
    """Union the stored sessions with the exported records, without deduplicating."""
    stored_df = read_sessions(spark, source).select(*EXPORT_FIELDS, SESSIONS.weight)
    return union_with_origin(
        {"stored": stored_df, "export": csv_scan(spark, source).drop("line_id")}
    )


def merge_exports(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert each session's latest exported record into a copy of the session table.

    The result is committed atomically as a new version of ``sessions``, so an interrupted run leaves
    either the old table or the new one. Invalid lines are written to ``quarantine``.
    """
    folder = resolve_output_folder(spark, output, "merge_exports")
    table = VersionedTable(folder.child("sessions"))
    stored_df = read_sessions(spark, source)
    with cached(_read_parsed_lines(spark, source)) as parsed_df:
        folder.write("quarantine", exports.rejects(parsed_df))
        table.commit(
            upsert(
                stored_df,
                get_latest_rows(exports.records(parsed_df), [SESSIONS.id], "line_id"),
                SESSIONS.id,
            )
        )
    return table.read().select(*EXPORT_FIELDS, SESSIONS.weight, "change_kind")


def prepare_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    without_ids: bool = False,
) -> DataFrame:
    """Build the ``prepared`` CSV folder for the model jobs from raw exports, adding robustness weights.

    Sessions are deduplicated to their latest record. Set ``without_ids`` for files that contain only the
    predictors and the label; each line is then treated as a separate session.

    Also writes ``quarantine`` (invalid lines), ``incomplete`` (excluded sessions and their missing
    columns), ``missing_cells``, ``outliers`` (weight below 0.1) and the ``robust_fit`` report.
    """
    folder = resolve_output_folder(spark, output, "prepare_sessions")
    with cached(
        _read_parsed_lines(
            spark, source, FIELDS_WITHOUT_IDS if without_ids else EXPORT_FIELDS
        )
    ) as parsed_df:
        folder.write("quarantine", exports.rejects(parsed_df))
        latest_df = checkpoint_dataframe(
            get_latest_rows(exports.records(parsed_df), [SESSIONS.id], "line_id")
        )

    weighted_df, _ = run_concurrently(
        spark,
        lambda: _with_robust_weights(latest_df.filter(SESSIONS.complete()), folder),
        lambda: _quarantine_incomplete_sessions(latest_df, folder),
    )
    prepared_df = write_prepared(weighted_df, folder)
    folder.write(
        "outliers",
        find_low_weight_rows(weighted_df.select(*PREPARED_FIELDS), SESSIONS.weight),
    )
    return prepared_df


def _quarantine_incomplete_sessions(sessions_df: DataFrame, folder: Folder) -> None:
    required_cols = (*SESSIONS.predictors, SESSIONS.label)
    flagged_df = sessions_df.withColumn(
        "missing_columns", SESSIONS.missing_names(*required_cols)
    )
    folder.write("incomplete", flagged_df.filter("size(missing_columns) > 0"))
    missing_counts_df = folder.write(
        "missing_cells", count_missing(sessions_df, SESSIONS, required_cols)
    )
    totals = missing_counts_df.filter("column_name = 'total'").first()
    folder.report("missing", cells=totals.n_cells, missing_cells=totals.n_missing)


def _with_robust_weights(complete: DataFrame, folder: Folder) -> DataFrame:
    fit = fit_robust(complete, SESSIONS, ROBUST_PREDICTORS)
    folder.report("robust_fit", **fit.summary())
    return fit.weigh(complete, SESSIONS, SESSIONS.weight)
