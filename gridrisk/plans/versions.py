"""SCD Type 2 history for connections, and change counts between consecutive cleaned snapshots."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    first,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from gridrisk.operators.latest import deduplicate_by_key
from gridrisk.plans.cleaning import current_version_columns
from gridrisk.schemas import CONNECTION_KEY, STATION_ROW_COLUMNS, STATIONS
from gridrisk.sources.batches import KeyedTable

TRACKED_COLUMNS = (
    "is_operational",
    "power_kw",
    "operator_id",
    "title",
    "latitude",
    "longitude",
)


def build_versions_from_snapshots(
    station_runs: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build SCD2 history from full snapshots, adding a connection version when tracked values change.

    A version is valid from the run in which it first appears until the next version starts. A
    connection's absence from a run does not close its version.
    """
    connection_window = Window.partitionBy(*CONNECTION_KEY).orderBy("run_at")
    tracked_values = struct(*tracked_columns)
    snapshots = station_runs.selectExpr(*CONNECTION_KEY, "run_at", *tracked_columns)
    version_starts = (
        deduplicate_by_key(snapshots, snapshots.columns, CONNECTION_KEY)
        .withColumn(
            "_same",
            lag(tracked_values).over(connection_window).eqNullSafe(tracked_values),
        )
        .filter("NOT _same")
    )
    return version_starts.select(
        *CONNECTION_KEY,
        row_number().over(connection_window).alias("version"),
        *tracked_columns,
        col("run_at").alias("valid_from"),
        lead("run_at").over(connection_window).alias("valid_to"),
    ).withColumn("is_current", isnull("valid_to"))


def open_version_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the station version table, keyed by connection and status update time."""
    return KeyedTable(
        spark, root, STATIONS, [*CONNECTION_KEY, "date_last_status_update"]
    )


def initialize_versions(table: KeyedTable, connections: DataFrame) -> None:
    """Upsert one row per connection as its initial, open version."""
    open_version_columns = {
        "valid_to": lit(None).cast("timestamp"),
        "is_current": lit(True),
    }
    table.upsert(connections.withColumns(open_version_columns))


def merge_scd2(table: KeyedTable, incoming: DataFrame, run_at: datetime) -> None:
    """Insert each incoming row that is new or strictly newer, and close the version it supersedes.

    Closed and new versions are written in a single upsert, so readers never see a partial update.
    """
    current_versions = (
        table.read().filter("is_current").withColumn("_incoming", lit(False))
    )
    incoming_versions = incoming.withColumns(
        {**current_version_columns(run_at), "_incoming": lit(True)}
    )
    latest_first_window = Window.partitionBy(*CONNECTION_KEY).orderBy(
        desc_nulls_last("date_last_status_update"), "_incoming"
    )
    is_incoming = col("_incoming")
    table.upsert(
        current_versions.unionByName(incoming_versions)
        .withColumn("_succeeded", first(is_incoming).over(latest_first_window))
        .filter("_succeeded")
        .withColumns(
            {"valid_to": when(~is_incoming, lit(run_at)), "is_current": is_incoming}
        )
    )


def count_changes_between_runs(station_runs: DataFrame) -> DataFrame:
    """Count the added, removed, changed and unchanged connections for each run after the first.

    Rows are compared by two independent 64-bit hashes, so 16 bytes are shuffled instead of 36
    columns. Each row is first compared with its connection's previous row. Whether that row belongs
    to the immediately preceding run is checked after aggregation.
    """
    value_columns = [name for name in STATION_ROW_COLUMNS if name not in CONNECTION_KEY]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in value_columns)
    row_hashes = station_runs.selectExpr(
        *CONNECTION_KEY,
        "run_at",
        f"xxhash64(1, {hash_args}) AS low",
        f"xxhash64(2, {hash_args}) AS high",
    )

    connection_window = Window.partitionBy(*CONNECTION_KEY).orderBy("run_at")
    fingerprint = struct("low", "high")
    comparisons = deduplicate_by_key(
        row_hashes, row_hashes.columns, CONNECTION_KEY
    ).select(
        "run_at",
        lag("run_at").over(connection_window).alias("seen_at"),
        (lag(fingerprint).over(connection_window) == fingerprint).alias("is_same"),
    )
    run_counts = (
        comparisons.groupBy("run_at", "seen_at")
        .agg(count("*").alias("kept"), count_if("is_same").alias("same"))
        .groupBy("run_at")
        .agg(
            F.sum("kept").alias("size"),
            F.max(struct("seen_at", "kept", "same")).alias("last"),
        )
    )
    # This unpartitioned window has only one row per run, regardless of the number of connections.
    previous_run = lag(struct("run_at", "size")).over(Window.orderBy("run_at"))
    return (
        run_counts.withColumn("previous", previous_run)
        .filter("previous IS NOT NULL")
        .selectExpr(
            "*",
            "IF(last.seen_at = previous.run_at, last.kept, 0) AS kept",
            "IF(last.seen_at = previous.run_at, last.same, 0) AS same",
        )
        .selectExpr(
            "run_at",
            "previous.run_at AS previous_run_at",
            "size - kept AS added",
            "previous.size - kept AS removed",
            "kept - same AS changed",
            "same AS unchanged",
        )
    )
