"""The daily job: ingest both feeds into the lake, build the scored models and run the data tests.

Each stage is idempotent and reads the previous stage's stored output. To resume an interrupted
run, restart it with the same run time. An exception in any stage aborts the run. With
``incremental``, cleaning reuses the previous run's rows and parses only new files.
"""

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from gridrisk.functions.scoring import ENERGY_RATE
from gridrisk.plans import ingestion, landing, silver
from gridrisk.plans.gold import build_models
from gridrisk.plans.ingestion import DEFAULT_COUNTRY
from gridrisk.quality.suite import ValidationResult, check_warehouse
from gridrisk.sources.files import FileStore
from gridrisk.sources.lake import STATION_SOURCE, WEATHER_SOURCE, Lake, Source
from gridrisk.sources.lease import exclusive_run
from gridrisk.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Stages = dict[str, Callable[[], object]]


class Feeds(NamedTuple):
    """The input feeds: station registry records and weather API responses."""

    stations: DataFrame
    weather: DataFrame


def refresh_lake(
    lake: Lake,
    feeds: Feeds,
    run_at: datetime,
    country: str = DEFAULT_COUNTRY,
    incremental: bool = False,
) -> None:
    """Ingest and clean the stations, then the weather for their zones."""
    with exclusive_run(lake.spark, _get_lease_path(lake)) as confirm_lease:
        for name, stage in _build_lake_stages(
            lake, feeds, run_at, country, incremental
        ).items():
            confirm_lease()
            log.info("Run %s: stage %s.", run_at.isoformat(), name)
            stage()


def run_daily(
    lake: Lake,
    warehouse: Warehouse,
    feeds: Feeds,
    run_at: datetime,
    energy_rate: float = ENERGY_RATE,
    country: str = DEFAULT_COUNTRY,
    incremental: bool = False,
    stop_after: str | None = None,
) -> ValidationResult | None:
    """Refresh the lake, load the run date, build the models and return the validation result.

    Test failures do not trigger a rollback. With ``stop_after``, the run ends after the named stage
    and returns None. Stages completed by an earlier attempt are skipped.
    """
    run_at = run_at.astimezone(UTC)

    def load_source(source: Source) -> None:
        landing.load(warehouse, source, lake.cleaned_runs(source, run_at.date()))

    stages: Stages = {
        **_build_lake_stages(lake, feeds, run_at, country, incremental),
        "load_stations": lambda: load_source(STATION_SOURCE),
        "load_weather": lambda: load_source(WEATHER_SOURCE),
        "build_models": lambda: build_models(warehouse, run_at, energy_rate),
    }
    if stop_after is not None and stop_after not in stages:
        raise ValueError(
            f"No stage {stop_after!r}; the stages are {', '.join(stages)}."
        )

    files = FileStore(lake.spark)
    with exclusive_run(lake.spark, _get_lease_path(lake)) as confirm_lease:
        for name, stage in stages.items():
            marker_path = f"{warehouse.home}/runs/{run_at:%Y%m%dT%H%M%SZ}/{name}.done"
            if not files.exists(marker_path):
                confirm_lease()
                log.info("Run %s: stage %s.", run_at.isoformat(), name)
                stage()
                files.create_new(marker_path)
            if name == stop_after:
                return None
        return check_warehouse(warehouse)


def get_run_metrics(lake: Lake, run_at: datetime) -> dict[str, int]:
    """Count the station records landed and the weather zones requested by a completed run."""
    landed = lake.raw_lines(STATION_SOURCE, run_at.astimezone(UTC).date())
    return {
        "landed_records": landed.filter(landed["landed_at"] == run_at).count(),
        "requested_zones": ingestion.get_known_zones(lake, run_at).count(),
    }


def _get_lease_path(lake: Lake) -> str:
    return f"{lake.raw}/state/lease"


def _build_lake_stages(
    lake: Lake, feeds: Feeds, run_at: datetime, country: str, incremental: bool
) -> Stages:
    def land_weather() -> None:
        ingestion.land_weather(
            lake, ingestion.get_known_zones(lake, run_at), feeds.weather, run_at
        )

    return {
        "land_stations": lambda: ingestion.land_stations(
            lake, feeds.stations, run_at, country
        ),
        "mark_stations": lambda: ingestion.save_watermark(lake, STATION_SOURCE, run_at),
        "clean_stations": lambda: silver.clean_stations(lake, run_at, incremental),
        "land_weather": land_weather,
        "mark_weather": lambda: ingestion.save_watermark(lake, WEATHER_SOURCE, run_at),
        "clean_weather": lambda: silver.clean_weather(lake, run_at, incremental),
    }
