"""Streaming jobs that score connections by combining the station and weather streams."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from gridrisk.functions.scoring import ENERGY_RATE
from gridrisk.functions.times import from_micros
from gridrisk.functions.zones import drop_null_zone_keys
from gridrisk.operators.joins import lookup_join
from gridrisk.plans import cleaning, models
from gridrisk.schemas import CONNECTION_KEY, READING_COLUMNS, ZONE_KEY, schema_of
from gridrisk.session import (
    cached,
    materialize,
    run_concurrently,
    use_concurrent_writers,
)
from gridrisk.sources.batches import BatchStore, KeyedTable
from gridrisk.sources.history import HistoryTable
from gridrisk.sources.lake import union_sources
from gridrisk.streaming.job import StreamJob

_LIVE_COLUMNS = """
    station_id connection_id weather_zone_id is_operational power_kw condition temperature_f
    wind_speed risk_score risk_band est_revenue_at_risk
""".split()

# Limits the number of files each task writes, regardless of the size of the run backlog.
_RUNS_PER_APPEND = 16

# Runs arrive in order, so a write task sees only a few and can keep a file open for each.
_OPEN_RUNS_PER_TASK = 16


class LiveRisk(StreamJob):
    """Maintains each connection's current risk score from raw station and weather lines."""

    def __init__(
        self, spark: SparkSession, folder: str, energy_rate: float = ENERGY_RATE
    ):
        super().__init__(spark, folder)
        self._energy_rate = energy_rate
        self._connections = KeyedTable(
            spark,
            f"{folder}/connections",
            schema_of([*cleaning.SCORING_COLUMNS, "line_id", "element_no"]),
            CONNECTION_KEY,
            cleaning.station_dedup_order(),
        )
        self._zones = KeyedTable(
            spark,
            f"{folder}/zones",
            schema_of([*READING_COLUMNS, "line_id"]),
            ZONE_KEY,
            cleaning.reading_dedup_order(),
        )
        # Secondary index from each zone to every connection ever reported in it.
        index_cols = [*ZONE_KEY, *CONNECTION_KEY]
        self._places = KeyedTable(
            spark,
            f"{folder}/places",
            schema_of(index_cols),
            index_cols,
            bucket_by=ZONE_KEY,
        )
        # A row with a data quality error acts as a tombstone for the connection's earlier score.
        risk_schema = schema_of([*_LIVE_COLUMNS, "data_quality_error"])
        self._risk = KeyedTable(spark, f"{folder}/risk", risk_schema, CONNECTION_KEY)

    def writer(
        self, raw_stations_df: DataFrame, raw_weather_df: DataFrame
    ) -> DataStreamWriter:
        return union_sources(raw_stations_df, raw_weather_df).writeStream.foreachBatch(
            self.process
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert station and weather rows, then rescore only connections the batch can affect."""
        stations_df = cleaning.parse_station_rows(
            batch_df.filter("source = 'station'"), cleaning.SCORING_COLUMNS
        )
        readings_df = cleaning.parse_weather_readings(
            batch_df.filter("source = 'weather'")
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: self._connections.upsert(
                    cleaning.get_latest_station_rows(stations_df), batch_id
                ),
                lambda: self._zones.upsert(
                    cleaning.get_latest_readings(readings_df), batch_id
                ),
            ],
        )
        batch_connections_df = self._connections.offered(batch_id)
        with cached(
            self._affected_keys(batch_connections_df, self._zones.offered(batch_id))
        ) as keys_df:
            connections_df = materialize(
                self._connections.read(only=keys_df), "affected"
            )
        weather_df = self._zones.read(only=connections_df).drop("line_id")
        scored_df = models.score_connections(
            connections_df, weather_df, energy_rate=self._energy_rate
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: self._risk.upsert(scored_df, batch_id),
                lambda: self._places.upsert(
                    drop_null_zone_keys(batch_connections_df), batch_id
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self._risk.read().filter("NOT data_quality_error").select(*_LIVE_COLUMNS)

    def _affected_keys(
        self, batch_connections_df: DataFrame, readings_df: DataFrame
    ) -> DataFrame:
        """Return the keys of connections in the batch or ever reported in its readings' zones."""
        zones_df = readings_df.selectExpr(*ZONE_KEY, "true AS has_news")
        candidates_df = self._places.candidates(near=zones_df)
        matched_df = lookup_join(
            candidates_df, zones_df, ZONE_KEY, CONNECTION_KEY
        ).filter("has_news")
        return batch_connections_df.select(*CONNECTION_KEY).union(
            matched_df.select(*CONNECTION_KEY)
        )


class StatusHistory(StreamJob):
    """Builds the status history from two streams of cleaned runs, each arriving in run_at order.

    Rows are buffered in partitions by run. A run is scored and appended once both streams have
    advanced past it, since only then is it known which zones have no weather data. Station rows
    that arrive after their run was appended, which can happen after ``finish``, are inserted if
    their key is missing; existing rows are never updated.
    """

    needs_order = True

    def __init__(
        self, spark: SparkSession, folder: str, energy_rate: float = ENERGY_RATE
    ):
        super().__init__(spark, folder)
        self._energy_rate = energy_rate
        self._stations = BatchStore(
            spark, f"{folder}/stations", schema_of(models.STATUS_COLUMNS)
        )
        self._weather = BatchStore(
            spark, f"{folder}/weather", schema_of(models.CONDITION_COLUMNS)
        )
        combined_schema = schema_of([*models.STATUS_COLUMNS, *models.CONDITION_COLUMNS])
        self._drafts = BatchStore(spark, f"{folder}/drafts", combined_schema)
        self._history = HistoryTable(spark, f"{folder}/history")

    def writer(
        self, station_runs_df: DataFrame, weather_runs_df: DataFrame
    ) -> DataStreamWriter:
        stations_df = station_runs_df.select(*models.STATUS_COLUMNS)
        weather_df = weather_runs_df.select(*models.CONDITION_COLUMNS)
        return union_sources(stations_df, weather_df).writeStream.foreachBatch(
            self.process
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Buffer one micro-batch, then append completed runs to the history."""
        stores = self._stations, self._weather
        if any(batch_id not in store.numbers() for store in stores):
            self._file(batch_df, batch_id)
        latest_runs = [
            max((int(run) for _, run in store.partitions("run")), default=float("-inf"))
            for store in stores
        ]
        self._append_runs(before=min(latest_runs))

    def finish(self) -> None:
        """Flush all buffered runs. Call this once both streams have fully delivered them."""
        self._append_runs(before=float("inf"))

    def result(self) -> DataFrame:
        return self._history.read()

    def _file(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write both sources in one pass, since filtering a micro-batch still scans all of it.

        Each attempt uses a new staging directory, so retrying after a partial move is safe.
        """
        with use_concurrent_writers(batch_df.sparkSession, _OPEN_RUNS_PER_TASK):
            attempt_id = self._drafts.write(
                batch_df, source=col("source"), run=unix_micros("run_at")
            )
        staging_dir = self._drafts.path(attempt_id)
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: self._stations.adopt(f"{staging_dir}/source=station", batch_id),
                lambda: self._weather.adopt(f"{staging_dir}/source=weather", batch_id),
            ],
        )

    def _append_runs(self, before: float) -> None:
        file_store = self._stations.files
        marker_dir = f"{self.folder}/appended"
        markers = {
            path.rpartition("/")[2] for path in file_store.glob(f"{marker_dir}/*")
        }
        appended_runs = {marker.partition("_")[2] for marker in markers}
        pending_partitions = [
            (batch_id, run)
            for batch_id, run in self._stations.partitions("run")
            if f"{batch_id}_{run}" not in markers
            and (int(run) < before or run in appended_runs)
        ]
        for runs in batched(
            sorted({run for _, run in pending_partitions}, key=int), _RUNS_PER_APPEND
        ):
            station_partitions = [
                part for part in pending_partitions if part[1] in runs
            ]
            weather_partitions = [
                part for part in self._weather.partitions("run") if part[1] in runs
            ]
            scored_df = models.build_status_history(
                self._stations.read_partitions("run", station_partitions),
                self._weather.read_partitions("run", weather_partitions),
                self._energy_rate,
                for_storage=True,
            )
            self._history.append_missing(
                scored_df, [from_micros(int(run)) for run in runs]
            )
        for batch_id, run in pending_partitions:
            file_store.create_new(f"{marker_dir}/{batch_id}_{run}")
