"""A streaming job that cleans station and weather data directly from raw JSON files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType

from gridrisk.operators.joins import lookup_join
from gridrisk.plans import cleaning
from gridrisk.schemas import CONNECTION_KEY, STATIONS, WEATHER, ZONE_KEY, schema_of
from gridrisk.session import run_concurrently
from gridrisk.sources.batches import KeyedTable
from gridrisk.sources.lake import union_sources
from gridrisk.sources.raw_files import ARRIVAL_ID_TYPE, assign_arrival_ids
from gridrisk.streaming.job import StreamJob

_OUTPUT_COLUMNS = """
    station_id connection_id title date_last_status_update is_operational power_kw
    data_quality_error lat_round lon_round station_file condition temperature_f wind_speed humidity
    ingested_at weather_file
""".split()


class RawFileUpsert(StreamJob):
    """Upserts two ``RawFolder.follow`` streams into the cleaned station and weather tables.

    Ties are broken by the greater file key and then the later line, so the result does not depend
    on when a file arrives, even if it belongs to a past date.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        arrival_id_type = DataType.fromDDL(ARRIVAL_ID_TYPE)
        self.stations = KeyedTable(
            spark,
            f"{folder}/stations",
            schema_of([*STATIONS.names, "element_no"], line_id=arrival_id_type),
            CONNECTION_KEY,
            cleaning.station_dedup_order(),
        )
        self.weather = KeyedTable(
            spark,
            f"{folder}/weather",
            schema_of(WEATHER.names, line_id=arrival_id_type),
            ZONE_KEY,
            cleaning.reading_dedup_order(),
        )

    def writer(
        self, raw_stations_df: DataFrame, raw_weather_df: DataFrame
    ) -> DataStreamWriter:
        return union_sources(raw_stations_df, raw_weather_df).writeStream.foreachBatch(
            self.process
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into both tables."""
        now = datetime.now(UTC)
        stations_df = cleaning.parse_station_rows(
            assign_arrival_ids(batch_df.filter("source = 'station'"))
        )
        stations_df = cleaning.get_latest_station_rows(stations_df).withColumns(
            cleaning.current_version_columns(now)
        )
        readings_df = cleaning.parse_weather_readings(
            assign_arrival_ids(batch_df.filter("source = 'weather'"))
        )
        readings_df = cleaning.get_latest_readings(readings_df).withColumn(
            "processed_at", lit(now)
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: self.stations.upsert(stations_df, batch_id),
                lambda: self.weather.upsert(readings_df, batch_id),
            ],
        )

    def result(self) -> DataFrame:
        """Return each connection joined to its zone's reading, with the source file of each."""
        stations_df = self.stations.read().withColumn(
            "station_file", col("line_id.delivery")
        )
        readings_df = self.weather.read().withColumn(
            "weather_file", col("line_id.delivery")
        )
        key_source_df = self.stations.candidates()
        return lookup_join(
            stations_df, readings_df, ZONE_KEY, CONNECTION_KEY, key_source_df
        ).select(*_OUTPUT_COLUMNS)
