"""Raw-layer audits: rejected lines, file recovery, row counts, timeliness and heavy hitters."""

from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, unix_seconds

from gridrisk.functions.times import utc_date
from gridrisk.operators.ordering import with_preceding_max
from gridrisk.plans import cleaning
from gridrisk.schemas import CONNECTION_KEY, RAW_LINES, ZONE_KEY
from gridrisk.session import materialize
from gridrisk.sources.lake import Lake, Source, union_sources

_COUNT_COLUMNS = (
    "files",
    "json_lines",
    "flat_rows",
    "bad_rows",
    "duplicates_removed",
    "rows_out",
)

# A frequent-items sketch of this size has a count error below 0.03 percent of all records.
_SKETCH_SIZE = 10_000
# Merge the per-task sketches in two stages so that no single task receives all of them.
_SKETCH_MERGE_GROUPS = 512


def find_rejected_lines(
    station_lines: DataFrame, weather_lines: DataFrame
) -> DataFrame:
    """Return the lines that produce no station row or weather reading, each with its ``reason``."""
    validated_df = union_sources(
        cleaning.validate_station_lines(station_lines),
        cleaning.validate_weather_lines(weather_lines).selectExpr(
            *RAW_LINES.names, "reason"
        ),
    )
    rejected_df = validated_df.filter("reason IS NOT NULL")
    return rejected_df.select("source", "line_id", "file_key", "reason", "raw_text")


def audit_file_recovery(
    lake: Lake, source: Source, first_run_at: datetime, second_run_at: datetime
) -> DataFrame:
    """Audit each delivered file across two cleaning runs, using their ledgers and stored rows.

    ``first_outcome`` is 'read', 'unreadable' or, if the first run did not see the file, 'absent'.
    ``records`` counts its JSON objects, and ``kept_after_*`` the cleaned rows derived from it.
    """

    def to_unit_counts(df: DataFrame, count_column: str) -> DataFrame:
        return df.selectExpr("line_id.delivery AS file_key", f"1L AS {count_column}")

    def count_records(read_by: datetime | None) -> DataFrame:
        records = cleaning.parse_station_records(
            lake.raw_lines(source, read_by=read_by), ["station_id"]
        )
        by_file = to_unit_counts(records, "records").groupBy("file_key")
        return materialize(
            by_file.agg(F.sum("records").alias("records")), "file-records"
        )

    try:
        record_counts_df = count_records(read_by=second_run_at)
    except Py4JJavaError as error:
        if not lake.skip_unreadable or "FAILED_READ_FILE" not in str(error):
            raise
        # A file was corrupted after cleaning, so fall back to checking that each file is readable.
        record_counts_df = count_records(read_by=None)

    metrics_df = lake.ledger(source, second_run_at).selectExpr(
        "file_key", "true AS is_delivered"
    )
    for partial_df in (
        lake.ledger(source, first_run_at).selectExpr(
            "file_key", "outcome = 'read' AS was_read"
        ),
        record_counts_df,
        to_unit_counts(lake.traced_run(source, first_run_at), "kept_after_first"),
        to_unit_counts(lake.traced_run(source, second_run_at), "kept_after_second"),
    ):
        metrics_df = metrics_df.unionByName(partial_df, allowMissingColumns=True)
    outcome_sql = (
        "CASE any(was_read) WHEN true THEN 'read' WHEN false THEN 'unreadable' END"
    )
    audit_df = metrics_df.groupBy("file_key").agg(
        expr("any(is_delivered) AS is_delivered"),
        expr(f"{outcome_sql} AS first_outcome"),
        *(
            F.sum(name).alias(name)
            for name in ("records", "kept_after_first", "kept_after_second")
        ),
    )
    return (
        audit_df.filter("is_delivered").drop("is_delivered").fillna(0).fillna("absent")
    )


def reconcile_cleaning_counts(
    station_lines: DataFrame, weather_lines: DataFrame
) -> DataFrame:
    """Reconcile the row counts of a cleaning run per source, parsing each line once."""
    stations = cleaning.flatten_station_lines(
        station_lines, [*CONNECTION_KEY, "data_quality_error"]
    ).selectExpr(
        *CONNECTION_KEY,
        "is_row AS competes",
        "NOT reason <=> 'malformed' AND coalesce(element_no, 0) = 0 AS is_json",
        "is_row AS is_flat",
        "is_row AND data_quality_error AS is_bad",
    )
    weather = cleaning.validate_weather_lines(weather_lines).selectExpr(
        *ZONE_KEY,
        "reason IS NULL AS competes",
        "NOT reason <=> 'malformed' AS is_json",
        "reason IS NULL OR reason = 'no_zone' AS is_flat",
        "reason = 'no_zone' AS is_bad",
    )
    partial_counts_df = union_sources(
        _compute_partial_counts(station_lines, stations, CONNECTION_KEY),
        _compute_partial_counts(weather_lines, weather, ZONE_KEY),
    )
    total_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS
    )
    return partial_counts_df.groupBy("source").agg(*total_exprs)


def _compute_partial_counts(
    lines: DataFrame, parsed_df: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Return partial counts: one row for the file count, and one per key for the other counts."""
    file_count_df = lines.filter(cleaning.is_data_file()).selectExpr(
        "count(DISTINCT file_key) AS files"
    )
    key_counts_df = parsed_df.groupBy(*keys, "competes").agg(
        expr("count_if(is_json) AS json_lines"),
        expr("count_if(is_flat) AS flat_rows"),
        expr("count_if(is_bad) AS bad_rows"),
        expr("IF(competes, count(*) - 1, 0) AS duplicates_removed"),
        expr("IF(competes, 1, 0) AS rows_out"),
    )
    return key_counts_df.drop(*keys, "competes").unionByName(
        file_count_df, allowMissingColumns=True
    )


def summarize_arrival_timeliness(station_lines: DataFrame) -> DataFrame:
    """Count fresh, repeated, late and undated records per day, by each station's high-water mark."""
    records = cleaning.parse_station_records(
        station_lines, ["station_id", "date_last_status_update"]
    )
    update_times_df = records.filter("station_id IS NOT NULL").select(
        "station_id",
        "line_id",
        utc_date("landed_at").alias("landed_date"),
        unix_seconds("date_last_status_update").alias("updated"),
    )
    running_max_df = with_preceding_max(
        materialize(update_times_df, "record-times"),
        ["station_id"],
        "line_id",
        "updated",
        "mark",
    )
    return running_max_df.groupBy("landed_date").agg(
        expr(
            "count_if(updated IS NOT NULL AND (updated <= mark) IS NOT TRUE) AS fresh"
        ),
        expr("count_if(updated = mark) AS repeated"),
        expr("count_if(updated < mark) AS late"),
        expr("count_if(updated IS NULL) AS undated"),
        expr("max(IF(updated < mark, mark - updated, NULL)) AS max_late_seconds"),
    )


def find_heavy_hitters(station_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the stations and operators that send at least ``min_share`` of all records.

    A single pass builds a fixed-size sketch per sender kind. The threshold is 25% below
    ``min_share``, a margin far larger than the sketch error, so there are no false negatives.
    """
    threshold = 0.75 * min_share
    top_k = int(1 / threshold) + 1
    sketch_size = max(_SKETCH_SIZE, 50 * top_k)
    senders_sql = (
        "stack(2, 'station', station_id, 'operator', operator_id) AS (kind, sender_id)"
    )
    sketch_sql = f"approx_top_k_accumulate(sender_id, {sketch_size})"
    merge_sql = f"approx_top_k_combine(sketch, {sketch_size})"
    return (
        cleaning.parse_station_records(station_lines, ["station_id", "operator_id"])
        .selectExpr(senders_sql)
        .filter("sender_id IS NOT NULL")
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("kind", "merger")
        .agg(expr(f"{sketch_sql} AS sketch"), expr("count(*) AS n"))
        .groupBy("kind")
        .agg(
            expr(f"approx_top_k_estimate({merge_sql}, {top_k}) AS top"),
            expr("sum(n) AS n"),
        )
        .selectExpr("kind", "inline(top) AS (sender_id, records)", "n AS total_records")
        .filter(col("records") >= col("total_records") * threshold)
    )
