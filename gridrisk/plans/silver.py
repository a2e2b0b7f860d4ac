"""Cleaning runs: parse and deduplicate a source's raw lines, and write the result by run date.

A full run parses all raw lines. An incremental run starts from the previous run's rows and parses
only unprocessed files, regardless of their partition. Each stored row tracks its source line, so
both modes break ties the same way and produce the same rows.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit

from gridrisk.plans import cleaning
from gridrisk.sources.lake import (
    STATION_SOURCE,
    WEATHER_SOURCE,
    CleaningInput,
    Lake,
    Source,
)

log = logging.getLogger(__name__)

# A run's row counts, plus any unreadable files under 'skipped_files'.
RunReport = dict[str, int | list[str]]

_IS_RECORD_SQL = (
    "is_carried IS NULL AND (reason IN ('malformed', 'not_object')) IS NOT TRUE"
)


def clean_stations(
    lake: Lake, run_at: datetime, incremental: bool = False
) -> RunReport | None:
    """Write each connection's latest row; return the run report, or None if no rows were written."""
    if (
        cleaning_input := _prepare_cleaning_input(
            lake, STATION_SOURCE, run_at, incremental
        )
    ) is None:
        return None
    previous_rows = cleaning_input.carried.selectExpr(
        "*", "true AS is_row", "true AS is_carried"
    )
    flattened = cleaning.flatten_station_lines(cleaning_input.lines).drop("landed_at")
    flattened = flattened.unionByName(previous_rows, allowMissingColumns=True)
    if cleaning_input.previous is None and flattened.filter("is_row").isEmpty():
        return _handle_empty_run(lake, cleaning_input)
    input_metrics = Observation()
    stations = flattened.observe(
        input_metrics,
        expr(f"count_if({_IS_RECORD_SQL} AND coalesce(element_no, 0) = 0) AS records"),
        expr("count_if(is_row) AS candidates"),
        expr("count_if(is_row AND data_quality_error) AS flagged"),
    ).filter("is_row")
    latest = cleaning.get_latest_station_rows(stations).withColumns(
        cleaning.current_version_columns(run_at)
    )
    return _write_cleaned_run(lake, cleaning_input, latest, input_metrics)


def clean_weather(
    lake: Lake, run_at: datetime, incremental: bool = False
) -> RunReport | None:
    """Write each zone's latest reading; return the run report, or None if no rows were written."""
    if (
        cleaning_input := _prepare_cleaning_input(
            lake, WEATHER_SOURCE, run_at, incremental
        )
    ) is None:
        return None
    previous_rows = cleaning_input.carried.selectExpr("*", "true AS is_carried")
    validated = cleaning.validate_weather_lines(cleaning_input.lines)
    validated = validated.drop("raw_text", "file_key", "landed_at")
    validated = validated.unionByName(previous_rows, allowMissingColumns=True)
    if cleaning_input.previous is None and validated.filter("reason IS NULL").isEmpty():
        return _handle_empty_run(lake, cleaning_input)
    input_metrics = Observation()
    readings = validated.observe(
        input_metrics,
        expr(f"count_if({_IS_RECORD_SQL}) AS records"),
        expr("count_if(reason IN ('bad_temperature', 'no_zone')) AS dropped"),
        expr("count_if(reason IS NULL) AS candidates"),
    ).filter("reason IS NULL")
    latest = cleaning.get_latest_readings(readings).withColumn(
        "processed_at", lit(run_at)
    )
    return _write_cleaned_run(lake, cleaning_input, latest, input_metrics)


def _prepare_cleaning_input(
    lake: Lake, source: Source, run_at: datetime, incremental: bool
) -> CleaningInput | None:
    if lake.has_cleaned(source, run_at):
        log.info("The %s rows of %s are cleaned already.", source.name, run_at)
        return None
    cleaning_input = lake.intake(source, run_at, incremental)
    for file_key in cleaning_input.skipped:
        log.warning(
            "Skipping %s, which cannot be read; the next run tries it again.", file_key
        )
    return cleaning_input


def _handle_empty_run(lake: Lake, cleaning_input: CleaningInput) -> None:
    log.warning(
        "The raw layer holds no usable %s record; no rows are written.",
        cleaning_input.source.name,
    )
    if lake.skip_unreadable:
        lake.store_ledger(cleaning_input)


def _write_cleaned_run(
    lake: Lake,
    cleaning_input: CleaningInput,
    latest: DataFrame,
    input_metrics: Observation,
) -> RunReport:
    """Write a run's rows, collecting metrics during the write to avoid an extra input scan."""
    output_metrics = Observation()
    lake.store_cleaned(
        cleaning_input, latest.observe(output_metrics, expr("count(1) AS rows_out"))
    )
    report = {**input_metrics.get, **output_metrics.get}
    report["duplicates_removed"] = report["candidates"] - report["rows_out"]
    if cleaning_input.skipped:
        report["skipped_files"] = cleaning_input.skipped
    log.info("Cleaned %s records: %s", cleaning_input.source.name, report)
    return report
