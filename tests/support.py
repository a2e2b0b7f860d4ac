"""Helpers for building small test inputs and comparing results."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb

from gridrisk import schemas
from gridrisk.session import create_literal_df

# Disable broadcast joins and partition coalescing so small inputs use the same plans as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_timestamp(day, hour=0, minute=0, second=0, microsecond=0):
    """Return a UTC timestamp in February 2026."""
    return datetime(2026, 2, day, hour, minute, second, microsecond, tzinfo=UTC)


def table(spark, schema, rows, **defaults):
    """Create a DataFrame from dicts, filling missing columns from ``defaults`` or with null."""
    filled_rows = ({**defaults, **row} for row in rows)
    return create_literal_df(
        spark, [[row.get(name) for name in schema.names] for row in filled_rows], schema
    )


def stations(spark, rows, run_column=False):
    """Create a DataFrame of cleaned station rows that are valid and current by default."""
    schema = schemas.schema_of(
        [*schemas.STATIONS.names, *(["run_at"] if run_column else [])]
    )
    return table(
        spark,
        schema,
        rows,
        data_quality_error=False,
        is_current=True,
        valid_from=make_timestamp(1),
    )


def weather(spark, rows, run_column=False):
    """Create a DataFrame of cleaned weather rows."""
    schema = schemas.schema_of(
        [*schemas.WEATHER.names, *(["run_at"] if run_column else [])]
    )
    return table(spark, schema, rows, processed_at=make_timestamp(1))


def lines(
    spark, records, first_id=0, landed_at=None, file_key="ev/2026/02/01/lines.json"
):
    """Create a DataFrame of raw lines with sequential IDs, serializing non-string records as JSON."""
    rows = [
        (
            line_id,
            file_key,
            landed_at or make_timestamp(1),
            item if isinstance(item, str) else json.dumps(item),
        )
        for line_id, item in enumerate(records, first_id)
    ]
    return create_literal_df(spark, rows, schemas.RAW_LINES)


def station_record(station_id=1, updated="2026-02-01T00:00:00Z", status=50, **members):
    """Build a raw station record with one connection."""
    return {
        "ID": station_id,
        "DateLastStatusUpdate": (
            updated.isoformat() if isinstance(updated, datetime) else updated
        ),
        "AddressInfo": {"Latitude": 40.0, "Longitude": -3.6},
        "Connections": [{"ID": 1, "StatusTypeID": status, "PowerKW": 22.0}],
        **members,
    }


def weather_record(
    taken="2026-02-01T00:00:00+00:00", temp=10.0, condition="Clear", **members
):
    """Build a raw weather record for the same zone as ``station_record``."""
    return {
        "main": {"temp": temp, "humidity": 50},
        "wind": {"speed": 3.0},
        "weather": [{"main": condition, "description": "sky"}],
        "_lat_round": 40.0,
        "_lon_round": -3.6,
        "_ingested_at": taken.isoformat() if isinstance(taken, datetime) else taken,
        **members,
    }


def collect_records(df):
    """Collect a DataFrame as dicts with timezone-aware timestamps, preserving row order."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Return sorted values for a single column, or sorted tuples for several (all by default)."""
    rows = [
        tuple(row.values())
        for row in collect_records(df.select(*columns or df.columns))
    ]
    rows.sort(key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_same_rows(actual, expected):
    """Assert two Arrow tables have the same columns, types and rows, up to row order and float tolerance."""
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    sorted_tables = (
        sorted((tuple(row.values()) for row in arrow_table.to_pylist()), key=_sort_key)
        for arrow_table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def haversine_metres(origin, destination):
    """Return the haversine distance between two (latitude, longitude) pairs, to the nearest metre."""
    lat1, lon1, lat2, lon2 = map(math.radians, (*origin, *destination))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    half_chord = math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)
    return math.floor(2 * 6_371_000 * math.asin(min(1, half_chord)) + 0.5)


def reference_connected_components(edges):
    """Return the connected components of a small graph as sorted lists."""
    components = {}
    for edge in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return sorted(
        map(
            sorted,
            {id(component): component for component in components.values()}.values(),
        )
    )


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return found == wanted


def _sort_key(row):
    return [(value is None, 0 if value is None else value) for value in row]
