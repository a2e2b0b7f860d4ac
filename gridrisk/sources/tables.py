"""Input tables stored as ``<folder>/<name>.parquet``, each a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from gridrisk.schemas import (
    CREWS,
    FORECASTS,
    RAW_LINES,
    STATIONS,
    TEXT,
    WEATHER,
    schema_of,
)
from gridrisk.session import apply_tuning
from gridrisk.sources.files import FileStore

# Feeds have no declared schema: their records are landed as is, with all their fields.
DECLARED_SCHEMAS = {
    "ingest_state": schema_of([], state_key=TEXT, raw_text=TEXT),
    "station_lines": RAW_LINES,
    "weather_lines": RAW_LINES,
    "ev_stations": STATIONS,
    "zone_weather": WEATHER,
    "station_runs": schema_of([*STATIONS.names, "run_at"]),
    "weather_runs": schema_of([*WEATHER.names, "run_at"]),
    "weather_forecasts": FORECASTS,
    "maintenance_crews": CREWS,
}

# Supported date partition layouts for tables of cleaned runs.
_DATE_PARTITION_GLOBS = ("run_date=????-??-??", "[0-9]???/[0-9]?/[0-9]?")


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table, using its declared schema if it has one."""
    reader = apply_tuning(spark).read
    path = table_path(folder, name)
    if name not in DECLARED_SCHEMAS:
        return reader.parquet(path)
    schema = DECLARED_SCHEMAS[name]
    df = reader.schema(schema).parquet(path)
    # Drop any extra columns added by partition discovery.
    return df if df.columns == schema.names else df.selectExpr(*schema.names)


def read_latest_partition(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest non-empty date partition of a runs table, falling back to the whole table."""
    reader = (
        apply_tuning(spark)
        .read.schema(DECLARED_SCHEMAS[name])
        .option("recursiveFileLookup", True)
    )
    for pattern in _DATE_PARTITION_GLOBS:
        for path in reversed(
            FileStore(spark).glob(f"{table_path(folder, name)}/{pattern}")
        ):
            if not (runs_df := reader.parquet(path)).isEmpty():
                return runs_df
    return read_table(spark, folder, name)
