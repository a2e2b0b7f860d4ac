"""The data lake: raw JSON Lines and cleaned Parquet data for both sources, partitioned by date.

::

    <raw>/ev/2026/03/01/run-000000/part-*.json          one directory per run
    <raw>/ev/2026/02/28/*.json                          files delivered by external tools
    <raw>/state/*.json                                  watermarks
    <cleaned>/ev/2026/03/01/run-000000/part-*.parquet
    <cleaned>/ledger/ev/2026/03/01/run-000000/          the raw files that a run covers

A run's directory is read only after it is committed, and is immutable from then on.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, when
from pyspark.sql.types import StructType

from gridrisk import schemas
from gridrisk.session import create_literal_df, run_concurrently
from gridrisk.sources.files import FileStore
from gridrisk.sources.raw_files import (
    ARRIVAL_ID_TYPE,
    RawFolder,
    make_arrival_id,
    get_reader_paths,
    materialize_listing,
)
from gridrisk.sources.watermarks import Watermark, parse_watermark

_RUN_DIR_FORMAT = "%Y/%m/%d/run-%H%M%S"
_RUN_DIR_GLOB = "run-" + "[0-9]" * 6
_LEDGER_SCHEMA = "file_key string, size bigint, in_archive boolean, outcome string"


class Source(NamedTuple):
    """One of the two upstream data sources stored in the lake."""

    name: str
    folder: str
    state_key: str
    cleaned_schema: StructType


# The names of each source's directory and watermark file in the lake.
STATION_SOURCE = Source(
    "station", "ev", "state/ev_stations_last_ingestion.json", schemas.STATIONS
)
WEATHER_SOURCE = Source(
    "weather", "weather", "state/weather_last_ingestion.json", schemas.WEATHER
)
SOURCES = (STATION_SOURCE, WEATHER_SOURCE)


class CleaningInput(NamedTuple):
    """A cleaning run's input: lines to parse, rows to carry forward, and their source files.

    ``previous`` is the run whose rows are carried forward, if any. A stored run is never empty.
    """

    source: Source
    run_at: datetime
    lines: DataFrame
    carried: DataFrame
    files: DataFrame
    skipped: list[str]
    previous: datetime | None = None


def union_sources(stations_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Union both sources by column name, tagging rows with a leading ``source`` column."""
    tagged_stations_df = stations_df.selectExpr(
        f"'{STATION_SOURCE.name}' AS source", "*"
    )
    tagged_weather_df = weather_df.selectExpr(f"'{WEATHER_SOURCE.name}' AS source", "*")
    return tagged_stations_df.unionByName(tagged_weather_df, allowMissingColumns=True)


def get_date_dir(source: Source, day: date) -> str:
    """Return a source's directory for one date, such as 'ev/2026/03/01'."""
    return f"{source.folder}/{day:%Y/%m/%d}"


def extract_date_dir(path: Column | str) -> Column:
    """Extract the date directory from a file path."""
    return regexp_extract(path, r"(\w+/\d{4}/\d\d/\d\d)/(?:run-\d+/)?[^/]+$", 1)


def read_watermark_from_state(state_df: DataFrame, source: Source) -> datetime | None:
    """Read a source's watermark from a table of (state_key, raw_text) state objects."""
    state_row = state_df.filter(col("state_key") == source.state_key).first()
    return parse_watermark(state_row["raw_text"] if state_row else None)


class Lake:
    """Reads and writes the raw and cleaned layers.

    ``archives`` optionally maps each source to a Parquet table of historical raw lines. These are
    read in place as part of the raw layer and precede all files in arrival order. An unreadable raw
    file fails the job, unless ``skip_unreadable`` is set, in which case the whole file is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: str,
        cleaned: str,
        archives: Mapping[Source, str] | None = None,
        skip_unreadable: bool = False,
    ):
        self.spark = spark
        self.raw = raw
        self.cleaned = cleaned
        self._archives = archives or {}
        self.skip_unreadable = skip_unreadable
        self._files = FileStore(spark)

    def watermark(self, source: Source) -> Watermark:
        """Return a source's ingestion watermark."""
        return Watermark(self.spark, f"{self.raw}/{source.state_key}")

    def landed_runs(self, source: Source) -> list[datetime]:
        """List the runs committed to the raw layer, oldest first."""
        return self._complete_runs(self.raw, source)

    def has_landed(self, source: Source, run_at: datetime) -> bool:
        """Return whether the run is committed to the raw layer."""
        return self._files.is_complete(_get_run_dir(self.raw, source, run_at))

    def land(self, source: Source, records_df: DataFrame, run_at: datetime) -> None:
        """Write records as JSON Lines, including null fields, to the run's raw directory."""
        writer = records_df.write.format("json").option("ignoreNullFields", False)
        self._files.write_once(writer, _get_run_dir(self.raw, source, run_at))

    def raw_files(self, source: Source, day: date | None = None) -> DataFrame:
        """List a source's '.json' files for one date or all dates, excluding uncommitted runs."""
        is_landed = self._is_landed(source)
        return self._folder(source, day).listing().filter(is_landed)

    def raw_lines(
        self, source: Source, day: date | None = None, read_by: datetime | None = None
    ) -> DataFrame:
        """Read a source's raw JSON lines for one date, or for all dates including the archive.

        ``line_id`` is a struct here. It sorts in arrival order: by file or run, then by position.
        ``read_by`` optionally identifies a cleaning run. Files that its ledger marks as read at
        their current size skip the readability check, so one corrupted since then fails the job.
        """
        if self.skip_unreadable:
            lines_df = self.lines_of(source, self.raw_files(source, day), read_by)
        else:
            is_landed = self._is_landed(source)
            lines_df = self._folder(source, day).lines().filter(is_landed)
        if day is None and source in self._archives:
            return self._archived_lines([self._archives[source]]).union(lines_df)
        return lines_df

    def lines_of(
        self, source: Source, files_df: DataFrame, read_by: datetime | None = None
    ) -> DataFrame:
        """Like ``raw_lines``, for a subset of ``raw_files``; other files are not opened."""
        return self._readable_lines(source, materialize_listing(files_df), read_by)[0]

    def intake(
        self, source: Source, run_at: datetime, incremental: bool
    ) -> CleaningInput:
        """Select a run's input: a full load, or the previous run's rows plus any new files.

        A file is new unless the previous run's ledger marks it as read at its current size.
        """
        files_df = self.raw_files(source).withColumn("in_archive", lit(False))
        if source in self._archives:
            parent, _, name = self._files.absolute(self._archives[source]).rpartition(
                "/"
            )
            archive_files = RawFolder(self.spark, parent, name, "*").listing()
            files_df = files_df.union(archive_files.withColumn("in_archive", lit(True)))

        previous_run = self._last_accounted_run(source, run_at) if incremental else None
        new_files_df = files_df
        previous_df = self.traced_run(source, previous_run)
        if previous_run is not None:
            processed_df = self.ledger(source, previous_run).filter("outcome = 'read'")
            new_files_df = files_df.join(
                processed_df, ["file_key", "size", "in_archive"], "left_anti"
            )
        elif not self.skip_unreadable:
            return CleaningInput(
                source, run_at, self.raw_lines(source), previous_df, files_df, []
            )
        new_files_df = materialize_listing(new_files_df)
        lines_df, skipped = self._readable_lines(
            source, new_files_df.filter("NOT in_archive")
        )
        if archive_files := get_reader_paths(new_files_df.filter("in_archive")):
            lines_df = self._archived_lines(archive_files).union(lines_df)
        return CleaningInput(
            source, run_at, lines_df, previous_df, files_df, skipped, previous_run
        )

    def ledger(self, source: Source, run_at: datetime) -> DataFrame:
        """Read a cleaning run's file ledger, where ``outcome`` is 'read' or 'unreadable'."""
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(
            self._ledger_folder(source, run_at)
        )

    def store_ledger(self, run_input: CleaningInput) -> None:
        """Write the ledger of a run's input files, replacing that of any earlier attempt."""
        outcome = when(col("file_key").isin(run_input.skipped), "unreadable").otherwise(
            "read"
        )
        ledger_df = run_input.files.drop("uri").withColumn("outcome", outcome)
        ledger_dir = self._ledger_folder(run_input.source, run_input.run_at)
        self._files.set_aside(ledger_dir)
        self._files.write_once(
            ledger_df.hint("rebalance").write.format("parquet"), ledger_dir
        )

    def finished_cleanings(self, source: Source) -> list[datetime]:
        """List the runs committed to the cleaned layer, oldest first."""
        return self._complete_runs(self.cleaned, source)

    def has_cleaned(self, source: Source, run_at: datetime) -> bool:
        """Return whether the run is committed to the cleaned layer."""
        return self._files.is_complete(_get_run_dir(self.cleaned, source, run_at))

    def store_cleaned(self, run_input: CleaningInput, cleaned_df: DataFrame) -> None:
        """Write a run's cleaned rows, including ``run_at`` and ``line_id``, and its file ledger."""
        source = run_input.source
        run_at = run_input.run_at
        columns = schemas.conform_to_schema(cleaned_df, source.cleaned_schema).columns
        output_df = cleaned_df.selectExpr(*columns, "line_id").withColumn(
            "run_at", lit(run_at)
        )
        writer = output_df.write.format("parquet")
        path = _get_run_dir(self.cleaned, source, run_at)
        # Clear any earlier attempt's ledger first, so that it is never paired with these rows.
        self._files.set_aside(self._ledger_folder(source, run_at))
        writes = [
            lambda: self._files.write_once(writer, path),
            lambda: self.store_ledger(run_input),
        ]
        run_concurrently(self.spark, writes)

    def cleaned_runs(self, source: Source, day: date | None = None) -> DataFrame:
        """Read the cleaned rows for one date or all dates, including ``run_at``."""
        schema = schemas.schema_of([*source.cleaned_schema.names, "run_at"])
        date_glob = get_date_dir(source, day) if day else f"{source.folder}/*/*/*"
        run_dirs = self._files.complete_folders(
            f"{self.cleaned}/{date_glob}/{_RUN_DIR_GLOB}"
        )
        if not run_dirs:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*run_dirs)

    def cleaned_run(self, source: Source, run_at: datetime) -> DataFrame:
        """Read the cleaned rows of one committed run."""
        run_dir = _get_run_dir(self.cleaned, source, run_at)
        return self.spark.read.schema(source.cleaned_schema).parquet(run_dir)

    def traced_run(self, source: Source, run_at: datetime | None) -> DataFrame:
        """Read a run's cleaned rows with their ``line_id``; empty if the run is not committed."""
        schema = StructType(
            [*source.cleaned_schema, *StructType.fromDDL(f"line_id {ARRIVAL_ID_TYPE}")]
        )
        if run_at is None or not self.has_cleaned(source, run_at):
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            _get_run_dir(self.cleaned, source, run_at)
        )

    def _complete_runs(self, layer: str, source: Source) -> list[datetime]:
        run_dirs = self._files.complete_folders(
            f"{layer}/{source.folder}/*/*/*/{_RUN_DIR_GLOB}"
        )
        names = ("/".join(run_dir.split("/")[-4:]) for run_dir in run_dirs)
        return [
            datetime.strptime(name, _RUN_DIR_FORMAT).replace(tzinfo=UTC)
            for name in names
        ]

    def _last_accounted_run(self, source: Source, before: datetime) -> datetime | None:
        runs_with_ledger = set(self._complete_runs(f"{self.cleaned}/ledger", source))
        runs = runs_with_ledger.intersection(self.finished_cleanings(source))
        return max((run for run in runs if run < before), default=None)

    def _ledger_folder(self, source: Source, run_at: datetime) -> str:
        return _get_run_dir(f"{self.cleaned}/ledger", source, run_at)

    def _folder(self, source: Source, day: date | None = None) -> RawFolder:
        return RawFolder(
            self.spark, self.raw, get_date_dir(source, day) if day else source.folder
        )

    def _is_landed(self, source: Source) -> Column:
        """Build a predicate that excludes files of uncommitted runs.

        Call this before listing the files, so that a run that commits in between is excluded.
        """
        committed_runs = [
            f"{run_at:{_RUN_DIR_FORMAT}}" for run_at in self.landed_runs(source)
        ]
        run_dir = regexp_extract("file_key", r"(\d{4}/\d\d/\d\d/run-\d{6})/[^/]+$", 1)
        return run_dir.isin("", *committed_runs)

    def _readable_lines(
        self, source: Source, files_df: DataFrame, read_by: datetime | None = None
    ) -> tuple[DataFrame, list[str]]:
        raw_folder = self._folder(source)
        unchecked_df = files_df
        if read_by is not None:
            processed_df = self.ledger(source, read_by).filter(
                "outcome = 'read' AND NOT in_archive"
            )
            unchecked_df = materialize_listing(
                files_df.join(processed_df, ["file_key", "size"], "left_anti")
            )
        skipped = raw_folder.unreadable(unchecked_df) if self.skip_unreadable else []
        return (
            raw_folder.lines(files_df.filter(~col("file_key").isin(skipped))),
            skipped,
        )

    def _archived_lines(self, paths: Sequence[str]) -> DataFrame:
        archive_df = self.spark.read.schema(schemas.RAW_LINES).parquet(*paths)
        arrival_id = make_arrival_id(
            lit(""), col("line_id"), lit(0)
        )  # Sorts before files.
        return archive_df.selectExpr(*schemas.RAW_LINES.names).withColumn(
            "line_id", arrival_id
        )


def _get_run_dir(layer: str, source: Source, run_at: datetime) -> str:
    return f"{layer}/{source.folder}/{run_at.astimezone(UTC):{_RUN_DIR_FORMAT}}"
