"""Table schemas and mappings from raw JSON fields to cleaned columns."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampType()


class FieldMapping(NamedTuple):
    """A cleaned column and the dotted path of its source JSON field."""

    column: str
    path: str
    type: DataType


# Fields of a station record.
STATION_FIELDS = (
    FieldMapping("station_id", "ID", BIGINT),
    FieldMapping("uuid", "UUID", TEXT),
    FieldMapping("operator_id", "OperatorID", BIGINT),
    FieldMapping("operator_name", "OperatorInfo.Title", TEXT),
    FieldMapping("usage_type_id", "UsageTypeID", BIGINT),
    FieldMapping("status_type_id", "StatusTypeID", BIGINT),
    FieldMapping("number_of_points", "NumberOfPoints", BIGINT),
    FieldMapping("is_recently_verified", "IsRecentlyVerified", BOOLEAN),
    FieldMapping("date_created", "DateCreated", TIME),
    FieldMapping("date_last_verified", "DateLastVerified", TIME),
    FieldMapping("date_last_status_update", "DateLastStatusUpdate", TIME),
    FieldMapping("title", "AddressInfo.Title", TEXT),
    FieldMapping("address_line1", "AddressInfo.AddressLine1", TEXT),
    FieldMapping("address_line2", "AddressInfo.AddressLine2", TEXT),
    FieldMapping("town", "AddressInfo.Town", TEXT),
    FieldMapping("state_or_province", "AddressInfo.StateOrProvince", TEXT),
    FieldMapping("postcode", "AddressInfo.Postcode", TEXT),
    FieldMapping("country_id", "AddressInfo.CountryID", BIGINT),
    FieldMapping("country_iso_code", "AddressInfo.Country.ISOCode", TEXT),
    FieldMapping("latitude", "AddressInfo.Latitude", DOUBLE),
    FieldMapping("longitude", "AddressInfo.Longitude", DOUBLE),
    FieldMapping("related_url", "AddressInfo.RelatedURL", TEXT),
)

# Fields of each element in a station record's Connections array.
CONNECTION_FIELDS = (
    FieldMapping("connection_id", "ID", BIGINT),
    FieldMapping("connection_type_id", "ConnectionTypeID", BIGINT),
    FieldMapping("connection_type_name", "ConnectionType.FormalName", TEXT),
    FieldMapping("connection_status_type_id", "StatusTypeID", BIGINT),
    FieldMapping("level_id", "LevelID", BIGINT),
    FieldMapping("level_description", "Level.Description", TEXT),
    FieldMapping("amps", "Amps", DOUBLE),
    FieldMapping("voltage", "Voltage", DOUBLE),
    FieldMapping("power_kw", "PowerKW", DOUBLE),
    FieldMapping("current_type_id", "CurrentTypeID", BIGINT),
    FieldMapping("current_type_description", "CurrentType.Description", TEXT),
    FieldMapping("quantity", "Quantity", BIGINT),
)

# A given column name has the same type in every table.
COLUMN_TYPES: dict[str, DataType] = {
    **{field.column: field.type for field in STATION_FIELDS + CONNECTION_FIELDS},
    "is_operational": BOOLEAN,
    "lat_round": DOUBLE,
    "lon_round": DOUBLE,
    "data_quality_error": BOOLEAN,
    "valid_from": TIME,
    "valid_to": TIME,
    "is_current": BOOLEAN,
    "temperature_c": DOUBLE,
    "temperature_f": DOUBLE,
    "condition": TEXT,
    "condition_description": TEXT,
    "wind_speed": DOUBLE,
    "humidity": DOUBLE,
    "ingested_at": TIME,
    "processed_at": TIME,
    "weather_zone_id": TEXT,
    "weather_score": INT,
    "temp_score": INT,
    "wind_score": INT,
    "power_score": INT,
    "risk_score": INT,
    "risk_band": TEXT,
    "est_revenue_at_risk": DOUBLE,
    "scored_at": TIME,
    "run_at": TIME,
    "line_id": BIGINT,
    "element_no": INT,
    "file_key": TEXT,
    "landed_at": TIME,
    "raw_text": TEXT,
}


def schema_of(columns: Iterable[str], **extra_columns: DataType) -> StructType:
    """Build a schema from the named columns, followed by ``extra_columns``."""
    column_types = {name: COLUMN_TYPES[name] for name in columns} | extra_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


CONNECTION_KEY = ("station_id", "connection_id")
ZONE_KEY = ("lat_round", "lon_round")
WEATHER_MEASURES = (
    "temperature_c",
    "temperature_f",
    "condition",
    "condition_description",
    "wind_speed",
    "humidity",
)
STATION_ROW_COLUMNS = (
    *(field.column for field in STATION_FIELDS + CONNECTION_FIELDS),
    "is_operational",
    *ZONE_KEY,
    "data_quality_error",
)
READING_COLUMNS = (*ZONE_KEY, *WEATHER_MEASURES, "ingested_at")

# Selects the station rows used by downstream models. A null in either flag excludes the row.
VALID_STATION_FILTER = "data_quality_error = false AND is_current = true"

RAW_LINES = schema_of(["line_id", "file_key", "landed_at", "raw_text"])
STATIONS = schema_of([*STATION_ROW_COLUMNS, "valid_from", "valid_to", "is_current"])
WEATHER = schema_of([*READING_COLUMNS, "processed_at"])
FORECASTS = schema_of(
    [*ZONE_KEY, "condition", "temperature_f", "wind_speed"],
    issued_at=TIME,
    forecast_date=DATE,
)
CREWS = schema_of(
    [], crew_id=BIGINT, visits_per_day=BIGINT, area_lat=BIGINT, area_lon=BIGINT
)
STAGED_STATIONS = schema_of(
    name for name in STATIONS.names if name != "data_quality_error"
)
DIM_WEATHER = schema_of(["weather_zone_id", *WEATHER.names])
DIM_STATION = schema_of("""
    station_id uuid operator_id operator_name usage_type_id number_of_points is_recently_verified
    title address_line1 address_line2 town state_or_province postcode country_id country_iso_code
    latitude longitude lat_round lon_round related_url date_created date_last_verified
    """.split())
RISK = schema_of("""
    station_id connection_id title address_line1 town state_or_province postcode country_iso_code
    latitude longitude lat_round lon_round operator_name power_kw connection_type_name level_id
    is_operational date_last_status_update temperature_c temperature_f condition
    condition_description wind_speed humidity weather_zone_id weather_score temp_score wind_score
    power_score risk_score risk_band est_revenue_at_risk scored_at
    """.split())
HISTORY = schema_of("""
    station_id connection_id weather_zone_id is_operational risk_score risk_band
    est_revenue_at_risk weather_score temp_score wind_score power_score condition temperature_f
    wind_speed humidity date_last_status_update scored_at
    """.split())


class SchemaMismatch(ValueError):
    """Raised when an expected DataFrame column is missing or has the wrong type."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` against ``schema`` and select the schema's columns, dropping any others."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{field.name}: expected {expected}, found {actual_types.get(field.name, 'no such column')}"
        for field in schema
        if actual_types.get(field.name) != (expected := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))
    return df.selectExpr(*schema.names)
