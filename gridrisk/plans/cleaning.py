"""Cleaning of raw lines: parse, flatten, cast, flag quality errors and keep the latest row per key."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    date_trunc,
    expr,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from gridrisk.functions.numbers import (
    finite_or_null,
    parse_integer,
    parse_variant_number,
)
from gridrisk.functions.times import parse_iso_time
from gridrisk.functions.zones import zone_key
from gridrisk.operators.json_lines import parse_json_lines
from gridrisk.operators.latest import top_n_per_key, latest_first_order
from gridrisk.schemas import (
    CONNECTION_KEY,
    CONNECTION_FIELDS,
    DOUBLE,
    READING_COLUMNS,
    STATION_FIELDS,
    STATION_ROW_COLUMNS,
    TEXT,
    TIME,
    ZONE_KEY,
    FieldMapping,
)

# The StatusTypeID of an operational connection.
OPERATIONAL_STATUS_ID = 50

# The columns required to rank and score a station row.
SCORING_COLUMNS = (
    *CONNECTION_KEY,
    *ZONE_KEY,
    "date_last_status_update",
    "is_operational",
    "power_kw",
    "data_quality_error",
)

_STATUS_COLUMN = "connection_status_type_id"
_COLUMN_DEPENDENCIES = {
    "is_operational": (_STATUS_COLUMN,),
    "lat_round": ("latitude",),
    "lon_round": ("longitude",),
    "data_quality_error": ("station_id", "latitude", "longitude", "power_kw"),
}

# A coordinate that is present but unparseable is NaN at this point, so it is not flagged.
_MISSING_COORDINATES_SQL = (
    "record.AddressInfo.Latitude IS NULL OR record.AddressInfo.Longitude IS NULL"
)

_WEATHER_RECORD_SCHEMA = """
    _lat_round double, _lon_round double, _ingested_at string,
    main struct<temp: variant, humidity: double>,
    wind struct<speed: double>,
    weather array<struct<main: string, description: string>>
"""


def is_data_file() -> Column:
    """Return whether a line comes from a fully written '.json' file."""
    return col("file_key").endswith(".json")


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Keep the non-blank lines of '.json' files."""
    return lines_df.filter(is_data_file() & col("raw_text").rlike(r"[^ \t\r\n]"))


def parse_station_records(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``line_id``, ``landed_at`` and the station fields needed for ``columns`` per JSON object."""
    fields = _get_required_fields(STATION_FIELDS, columns)
    parsed_df = parse_json_lines(
        filter_data_lines(lines_df), _build_record_schema(fields)
    )
    return parsed_df.filter("reason IS NULL").select(
        "line_id", "landed_at", *_cast_fields("record", fields)
    )


def flatten_station_lines(
    lines_df: DataFrame, columns: Sequence[str] = STATION_ROW_COLUMNS
) -> DataFrame:
    """Explode Connections into one row per element, keeping one row for lines without any.

    Unparseable lines and non-object elements are kept with ``is_row`` set to false, so that one
    pass can account for all input. Only the fields required by ``columns`` are parsed.
    """
    station_fields = _get_required_fields(STATION_FIELDS, columns)
    connection_fields = _get_required_fields(CONNECTION_FIELDS, columns)
    record_schema = _build_record_schema(station_fields).add(
        "Connections", ArrayType(_build_record_schema(connection_fields))
    )
    derived = {
        name: column for name, column in _derived_columns().items() if name in columns
    }
    missing_coordinates = (
        _MISSING_COORDINATES_SQL if "data_quality_error" in derived else "NULL"
    )
    # Do not read ``record`` after the explode, or every row would carry the whole Connections array.
    return (
        parse_json_lines(filter_data_lines(lines_df), record_schema)
        .select(
            "*",
            *_cast_fields("record", station_fields),
            expr(f"{missing_coordinates} AS lacks_position"),
        )
        .selectExpr(
            "*", "posexplode_outer(record.Connections) AS (element_no, element)"
        )
        .select("*", *_cast_fields("element", connection_fields))
        .withColumns(derived)
        .selectExpr(
            "line_id",
            "element_no",
            "landed_at",
            *columns,
            "reason",
            "reason IS NULL AND (element_no IS NULL OR element IS NOT NULL) AS is_row",
        )
    )


def parse_station_rows(
    lines_df: DataFrame, columns: Sequence[str] = STATION_ROW_COLUMNS
) -> DataFrame:
    """Return one typed row per line and connection, or one row for a station without connections."""
    return (
        flatten_station_lines(lines_df, columns)
        .filter("is_row")
        .drop("reason", "is_row")
    )


def validate_station_lines(lines_df: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each data line, or null if the line produces at least one row."""
    connection_schema = _build_record_schema(
        _get_required_fields(CONNECTION_FIELDS, ["connection_id"])
    )
    record_schema = StructType().add("Connections", ArrayType(connection_schema))
    parsed_df = parse_json_lines(filter_data_lines(lines_df), record_schema)
    all_connections_invalid = (size("record.Connections") > 0) & forall(
        "record.Connections", isnull
    )
    reason = coalesce("reason", when(all_connections_invalid, "no_connection_object"))
    return parsed_df.select(*lines_df.columns, reason.alias("reason"))


def station_dedup_order() -> list[Column]:
    """Return the deduplication order for connections: latest update, latest line, first element."""
    return [
        *latest_first_order("date_last_status_update", "line_id"),
        asc("element_no"),
    ]


def get_latest_station_rows(stations_df: DataFrame) -> DataFrame:
    """Return the latest row for each connection, even if it has a data quality error."""
    return top_n_per_key(stations_df, CONNECTION_KEY, station_dedup_order())


def current_version_columns(valid_from: datetime) -> dict[str, Column]:
    """Return the validity columns of a row that becomes current at ``valid_from``."""
    return {
        "valid_from": lit(valid_from),
        "valid_to": lit(None).cast("timestamp"),
        "is_current": lit(True),
    }


def build_station_snapshot(stations_df: DataFrame, run_at: datetime) -> DataFrame:
    """Deduplicate flattened station rows into the cleaned snapshot for one run."""
    latest_df = get_latest_station_rows(stations_df)
    return latest_df.selectExpr(*STATION_ROW_COLUMNS).withColumns(
        current_version_columns(run_at)
    )


def validate_weather_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed reading columns to each data line, and a rejection ``reason`` if it is invalid."""
    parsed_df = parse_json_lines(
        filter_data_lines(lines_df), StructType.fromDDL(_WEATHER_RECORD_SCHEMA)
    )
    reason = expr("""
        CASE WHEN reason IS NOT NULL THEN reason
             WHEN celsius IS NULL AND try_cast(record.main.temp AS string) IS NOT NULL
                  THEN 'bad_temperature'
             WHEN lat_round IS NULL OR lon_round IS NULL THEN 'no_zone'
        END
        """)
    return (
        parsed_df.withColumn("celsius", parse_variant_number(col("record.main.temp")))
        .withColumns(_reading_columns())
        .select(*lines_df.columns, *READING_COLUMNS, reason.alias("reason"))
    )


def parse_weather_readings(lines_df: DataFrame) -> DataFrame:
    """Return one typed reading per valid line, with its ``line_id`` and ``landed_at``."""
    validated_df = validate_weather_lines(lines_df)
    return validated_df.filter("reason IS NULL").selectExpr(
        "line_id", "landed_at", *READING_COLUMNS
    )


def reading_dedup_order() -> list[Column]:
    """Return the deduplication order for a zone's readings: latest ingestion, then latest line."""
    return latest_first_order("ingested_at", "line_id")


def get_latest_readings(readings_df: DataFrame) -> DataFrame:
    """Return the latest reading for each zone."""
    return top_n_per_key(readings_df, ZONE_KEY, reading_dedup_order())


def build_weather_snapshot(readings_df: DataFrame, run_at: datetime) -> DataFrame:
    """Deduplicate weather readings into the cleaned snapshot for one run."""
    latest_df = get_latest_readings(readings_df)
    return latest_df.selectExpr(*READING_COLUMNS).withColumn(
        "processed_at", lit(run_at)
    )


def _get_required_fields(
    fields: Iterable[FieldMapping], columns: Sequence[str]
) -> tuple[FieldMapping, ...]:
    """Return the field mappings required to compute ``columns``."""
    required_columns = {
        source for name in columns for source in _COLUMN_DEPENDENCIES.get(name, (name,))
    }
    return tuple(field for field in fields if field.column in required_columns)


def _build_record_schema(members: Iterable[FieldMapping]) -> StructType:
    """Build a nested schema from the fields' JSON paths and parse types."""
    schema = StructType()
    for field in members:
        *parents, leaf = field.path.split(".")
        parent_struct = schema
        for name in parents:
            if name not in parent_struct.names:
                parent_struct.add(name, StructType())
            parent_struct = parent_struct[name].dataType
        parent_struct.add(StructField(leaf, _get_parse_type(field)))
    return schema


def _get_parse_type(field: FieldMapping) -> DataType:
    # A quoted "50" parses as a status but does not count as operational, so preserve the JSON type.
    if field.column == _STATUS_COLUMN:
        return VariantType()
    return TEXT if field.type == TIME else field.type


@cache
def _cast_fields(struct: str, members: tuple[FieldMapping, ...]) -> list[Column]:
    def cast_field(field: FieldMapping) -> Column:
        value = col(f"{struct}.{field.path}")
        if field.column == _STATUS_COLUMN:
            return parse_integer(value.try_cast("string"))
        if field.type == TIME:
            return date_trunc("second", parse_iso_time(value))
        return finite_or_null(value) if field.type == DOUBLE else value

    return [cast_field(field).alias(field.column) for field in members]


@cache
def _derived_columns() -> dict[str, Column]:
    is_operational = parse_variant_number(col("element.StatusTypeID")).eqNullSafe(
        OPERATIONAL_STATUS_ID
    )
    has_quality_error = "station_id IS NULL OR lacks_position OR (power_kw < 0) IS TRUE"
    return {
        "is_operational": when(isnotnull("element"), is_operational),
        "lat_round": zone_key(col("latitude")),
        "lon_round": zone_key(col("longitude")),
        "data_quality_error": expr(has_quality_error),
    }


@cache
def _reading_columns() -> dict[str, Column]:
    celsius = col("celsius")
    first_entry = get("record.weather", 0)
    return {
        "lat_round": finite_or_null(col("record._lat_round")) + 0.0,
        "lon_round": finite_or_null(col("record._lon_round")) + 0.0,
        "temperature_c": F.round(celsius, 2),
        "temperature_f": F.round(celsius * 9 / 5 + 32, 2),
        "condition": first_entry["main"],
        "condition_description": first_entry["description"],
        "wind_speed": finite_or_null(col("record.wind.speed")),
        "humidity": finite_or_null(col("record.main.humidity")),
        "ingested_at": parse_iso_time(col("record._ingested_at")),
    }
