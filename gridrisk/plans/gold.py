"""Build all or selected warehouse models in dependency order."""

import logging
from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gridrisk.functions.scoring import ENERGY_RATE, STANDARD_RULES, ScoringRules
from gridrisk.plans import models
from gridrisk.session import run_concurrently
from gridrisk.sources.history import HistoryTable
from gridrisk.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each model to its upstream dependencies. Models in the same layer are independent.
LAYERS = (
    {"stg_ev": (), "stg_weather": ()},
    {
        "dim_station": ("stg_ev",),
        "dim_weather": ("stg_weather",),
        "fct_risk": ("stg_ev", "stg_weather"),
    },
    {"fact_station_status": ("fct_risk",)},
)
MODEL_INPUTS = {name: inputs for layer in LAYERS for name, inputs in layer.items()}


def select_models(selection: Iterable[str] | None = None) -> list[str]:
    """List the selected models in build order. 'name+' also selects all downstream models."""
    selectors = list(MODEL_INPUTS if selection is None else selection)
    requested = {selector.removesuffix("+") for selector in selectors}
    if unknown := requested - MODEL_INPUTS.keys():
        raise ValueError(f"No such model: {', '.join(sorted(unknown))}")
    downstream = {
        selector.removesuffix("+") for selector in selectors if selector.endswith("+")
    }
    for name, inputs in MODEL_INPUTS.items():
        if downstream.intersection(inputs):
            downstream.add(name)
    return [name for name in MODEL_INPUTS if name in requested | downstream]


def build_models(
    warehouse: Warehouse,
    run_at: datetime,
    energy_rate: float = ENERGY_RATE,
    selection: Iterable[str] | None = None,
    rules: ScoringRules = STANDARD_RULES,
) -> None:
    """Register the staging views, replace the dimensions and risk table, and append to the history."""
    read_table = warehouse.table

    def build_model(name: str) -> None:
        match name:
            case "stg_ev" | "stg_weather":
                warehouse.create_view(name)
            case "dim_station":
                warehouse.replace(
                    name, models.build_station_dimension(read_table("stg_ev"))
                )
            case "dim_weather":
                warehouse.replace(
                    name, models.build_weather_dimension(read_table("stg_weather"))
                )
            case "fct_risk":
                inputs = read_table("stg_ev"), read_table("stg_weather")
                warehouse.replace(
                    name, models.build_risk_table(*inputs, run_at, energy_rate, rules)
                )
            case "fact_station_status":
                warehouse.append_history(read_table("fct_risk"))
        log.info("Built %s.", name)

    selected = select_models(selection)
    for layer in LAYERS:
        run_concurrently(
            warehouse.spark,
            [partial(build_model, name) for name in layer if name in selected],
        )


def append_runs(
    history: HistoryTable, station_runs: DataFrame, weather_runs: DataFrame
) -> None:
    """Score and append the runs that are newer than the stored history.

    Runs are filtered first, so zone skew is measured only on the rows that will be joined.
    """
    last_scored_at = history.last_scored_at()
    is_new = lit(True) if last_scored_at is None else col("run_at") > last_scored_at
    new_runs = station_runs.filter(is_new)
    scored = models.build_status_history(new_runs, weather_runs.filter(is_new))
    history.append_newer(
        scored, several_runs=last_scored_at is None, size_source=new_runs
    )
