"""Tests for parsing, flattening and latest-row deduplication. The malformed lines are synthetic."""

import json
import math
import re
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from gridrisk import schemas
from gridrisk.plans import cleaning
from gridrisk.quality import drift
from tests.support import (
    make_timestamp,
    lines,
    collect_records,
    station_record,
    values,
    weather_record,
)


def test_line_must_be_exactly_one_json_object(spark):
    expected = {
        "{}": None,
        ' \t{"ID": 1}\r ': None,
        '{"ID": NaN, "note": "NaN"}': None,
        '{"ID": "1", "ID": 2}': None,
        '{"Connections": [null, 3, []]}': "no_connection_object",
        '{"Connections": "two"}': "no_connection_object",
        **dict.fromkeys(
            ["7", "null", "NaN", '"busy"', "[]", '[{"ID": 1}]'], "not_object"
        ),
        **dict.fromkeys(
            [
                "{oops",
                '{"ID": 1',
                '{"ID": 1} x',
                '{"ID": 1}{"ID": 2}',
                '{"ID": 1}, {"ID": 2}',
                '{"ID": 1}, {"ID": 2}]}',
                '{"ID": 1}]}',
                '{"ID":1},{"_end":true}]}',
                '{"ID":1}],"values":[{"ID":2}',
                '{"ID":1}],"values":[{"_mark":0},{"ID":2}',
                '{"ID": 1},',
                '{"ID": 1,}',
                "{'ID': 1}",
                '{"ID": 01}',
                '{"other": Infinity}',
                '{"other": -NaN}',
                '{"other": "raw\ttab"}',
            ],
            "malformed",
        ),
    }
    validated_df = cleaning.validate_station_lines(
        lines(spark, [*expected, "", " \t\r\n"])
    )
    assert dict(values(validated_df, "raw_text", "reason")) == expected


def test_parses_very_long_and_deeply_nested_lines(spark):
    nested_json = '{"a":' * 6000 + "[NaN]" + "}" * 6000
    long_text = "x" * 21_000_000
    texts = [
        f'{{"ID": "1", "UUID": "{long_text}"}}',
        f'{{"ID": 2, "junk": {nested_json}}}',
        f'{{"ID": "3", "Connections": [7, {{"ID": 5, "StatusTypeID": {nested_json}}}]}}',
        f'{{"ID": "4", "junk": {"9" * 5000}}}',
        f'{{"ID": 5, "junk": {nested_json.replace("NaN", "1 1")}}}',
    ]
    raw_df = lines(spark, texts)
    parsed_df = cleaning.parse_station_rows(raw_df).selectExpr(
        "station_id", "connection_id", "length(uuid)"
    )
    assert values(parsed_df) == [
        (1, None, len(long_text)),
        (2, None, None),
        (3, 5, None),
        (4, None, None),
    ]
    rejected_df = cleaning.validate_station_lines(raw_df).filter("reason IS NOT NULL")
    assert values(rejected_df, "line_id", "reason") == [(4, "malformed")]

    profile_df = drift.profile_fields(raw_df.selectExpr("'station' AS source", "*"))
    non_object_df = profile_df.filter("json_type != 'object'")
    assert values(
        non_object_df.selectExpr("right(path, 6) AS ending", "json_type", "records")
    ) == [
        *[(".a.a.a", "array", 1)] * 2,
        *[(".a.a[]", "null", 1)] * 2,
        ("ID", "number", 1),
        ("ID", "string", 3),
        ("UUID", "string", 1),
        ("ctions", "array", 1),
        ("ions[]", "number", 1),
        ("junk", "number", 1),
        ("s[].ID", "number", 1),
    ]


def test_skips_non_json_files(spark):
    tmp_file_df = lines(
        spark, [station_record()], file_key="ev/2026/02/01/lines.json.tmp"
    )
    assert cleaning.parse_station_rows(tmp_file_df).isEmpty()


def test_explodes_connection_objects_and_keeps_stations_without_connections(spark):
    connection_lists = [[], None, [None], [{"ID": 1}, None, 7, {"ID": 2}], [{}]]
    records = [{"ID": 0}] + [
        {"ID": n, "Connections": items} for n, items in enumerate(connection_lists, 1)
    ]
    parsed_df = cleaning.parse_station_rows(lines(spark, records))
    assert values(
        parsed_df, "station_id", "element_no", "connection_id", "is_operational"
    ) == [
        (0, None, None, None),
        (1, None, None, None),
        (2, None, None, None),
        (4, 0, 1, False),
        (4, 3, 2, False),
        (5, 0, None, False),
    ]


def test_only_numeric_status_50_is_operational(spark):
    records = [
        station_record(n, status=s)
        for n, s in enumerate([50, 50.0, "50", 100, None, True])
    ]
    parsed_df = cleaning.parse_station_rows(lines(spark, records))
    assert values(
        parsed_df, "station_id", "connection_status_type_id", "is_operational"
    ) == [
        (0, 50, True),
        (1, 50, True),
        (2, 50, False),
        (3, 100, False),
        (4, None, False),
        (5, None, False),
    ]


def test_flags_missing_but_not_unparseable_coordinates(spark):
    def record_with_latitude(latitude):
        return station_record(AddressInfo={"Latitude": latitude, "Longitude": 1})

    def record_with_power(power_kw):
        return station_record(Connections=[{"PowerKW": power_kw}])

    cases = [
        (record_with_latitude("1.54"), 1.5, False),
        (record_with_latitude("see map"), None, False),
        (record_with_latitude(None), None, True),
        (record_with_latitude(math.nan), None, True),
        (station_record(AddressInfo="unknown"), None, True),
        (station_record("8x"), 40.0, True),
        (record_with_power(-1), 40.0, True),
        (record_with_power("-1"), 40.0, True),
        (record_with_power(None), 40.0, False),
    ]
    parsed_df = cleaning.parse_station_rows(
        lines(spark, [record for record, *_ in cases])
    )
    assert values(parsed_df, "line_id", "lat_round", "data_quality_error") == [
        (line_id, lat_round, has_error)
        for line_id, (_, lat_round, has_error) in enumerate(cases)
    ]


def test_unquoted_nan_becomes_null_without_altering_strings(spark):
    title = 'NaN "NaN": NaN, \\ ' * 5_000
    record = station_record(
        AddressInfo={"Latitude": math.nan, "Title": title, "Town": math.nan}
    )
    parsed_df = cleaning.parse_station_rows(lines(spark, [record]))
    assert values(parsed_df, "title", "town", "latitude") == [(title, None, None)]


def test_deduplicates_by_latest_update_then_latest_line_then_first_element(spark):
    duplicate_connections = [{"ID": 1, "Quantity": 1}, {"ID": 1, "Quantity": 2}]
    records = [
        station_record(1, "2026-02-02T00:00:00.900Z"),
        station_record(
            1, "2026-02-02T01:00:00+01:00", Connections=duplicate_connections
        ),
        station_record(1, "2026-02-01"),
        station_record(1, None),
        station_record(None, None, Connections=[], UUID="first"),
        station_record("8x", None, Connections=None, UUID="second"),
    ]
    snapshot_df = cleaning.build_station_snapshot(
        cleaning.parse_station_rows(lines(spark, records)), make_timestamp(9)
    )
    assert snapshot_df.schema.simpleString() == schemas.STATIONS.simpleString()
    assert values(
        snapshot_df, "station_id", "quantity", "uuid", "valid_from", "is_current"
    ) == [
        (1, 1, None, make_timestamp(9), True),
        (None, None, "second", make_timestamp(9), True),
    ]


@pytest.mark.parametrize(
    ("members", "expected"),
    [
        (
            {"temp": 21.456},
            {"temperature_c": 21.46, "temperature_f": 70.62, "reason": None},
        ),
        ({"temp": math.nan}, {"temperature_f": None, "reason": None}),
        ({"main": None}, {"temperature_f": None, "humidity": None, "reason": None}),
        ({"temp": "20"}, {"reason": "bad_temperature"}),
        ({"temp": [], "_lat_round": None}, {"reason": "bad_temperature"}),
        ({"_lat_round": "unset"}, {"reason": "no_zone"}),
        ({"_lat_round": "40.26"}, {"lat_round": 40.26, "reason": None}),
        ({"wind": {"speed": "calm"}}, {"wind_speed": None, "humidity": 50.0}),
        ({"weather": []}, {"condition": None}),
        ({"weather": [{"main": "Rain"}, {"main": "Mist"}]}, {"condition": "Rain"}),
        ({"weather": [7, {"main": "Mist"}]}, {"condition": None, "reason": None}),
        (
            {"taken": make_timestamp(1, 0, 0, 1, 25)},
            {"ingested_at": make_timestamp(1, 0, 0, 1, 25)},
        ),
    ],
)
def test_parses_and_validates_weather_lines(spark, members, expected):
    [row] = collect_records(
        cleaning.validate_weather_lines(lines(spark, [weather_record(**members)]))
    )
    assert {name: row[name] for name in expected} == expected


def test_keeps_latest_reading_per_zone_and_normalizes_negative_zero(spark):
    records = [
        weather_record(make_timestamp(2), 1.0, _lon_round=0.0),
        weather_record(make_timestamp(2), 2.0, _lon_round=-0.0),
        weather_record(make_timestamp(1), 3.0, _lon_round=0.0),
        weather_record(None, 4.0, _lon_round=0.0),
    ]
    snapshot_df = cleaning.build_weather_snapshot(
        cleaning.parse_weather_readings(lines(spark, records)), make_timestamp(9)
    )
    [(lon, temperature_c)] = values(snapshot_df, "lon_round", "temperature_c")
    assert (str(lon), temperature_c) == ("0.0", 2.0)


NUMBERS = st.integers(-60, 60) | st.sampled_from(
    [50, 50.0, 8.0, 0.25, -1.5, 2**62 + 1, math.nan]
)
SCALARS = (
    st.none()
    | st.booleans()
    | NUMBERS
    | NUMBERS.map(str)
    | st.text('aN"\\ :,é', max_size=5)
)
JSON_VALUES = (
    SCALARS | st.lists(SCALARS, max_size=2) | st.fixed_dictionaries({"ID": SCALARS})
)


def json_objects(**fields):
    return st.fixed_dictionaries({}, optional=fields)


def station_records(leaf):
    connection = json_objects(ID=leaf, StatusTypeID=leaf, PowerKW=leaf)
    return json_objects(
        ID=leaf,
        Other=JSON_VALUES,
        AddressInfo=json_objects(Latitude=leaf, Longitude=leaf) | leaf,
        Connections=st.none() | st.lists(connection | leaf, max_size=3),
    )


def parse_decimal(value):
    is_decimal = type(value) in (int, float, str) and re.fullmatch(
        r"-?\d+(\.\d+)?", str(value)
    )
    return Decimal(str(value)) if is_decimal else None


def parse_integer(value):
    decimal_value = parse_decimal(value)
    return (
        int(decimal_value)
        if decimal_value is not None and decimal_value % 1 == 0
        else None
    )


def reference_parse_line(line_id, text):
    """Yield the expected rows for one line using Python's standard JSON parser."""
    try:
        record = json.loads(text, parse_constant=lambda _: None)
    except ValueError:
        return
    address = (
        record.get("AddressInfo") if isinstance(record.get("AddressInfo"), dict) else {}
    )
    station_id = parse_integer(record.get("ID"))
    has_missing_fields = None in (
        station_id,
        address.get("Latitude"),
        address.get("Longitude"),
    )
    if not record.get("Connections"):
        yield line_id, None, station_id, None, None, None, has_missing_fields
    for element_no, connection in enumerate(record.get("Connections") or []):
        if isinstance(connection, dict):
            power_kw = parse_decimal(connection.get("PowerKW"))
            yield (
                line_id,
                element_no,
                station_id,
                parse_integer(connection.get("ID")),
                None if power_kw is None else float(power_kw),
                connection.get("StatusTypeID") == 50,
                has_missing_fields or (power_kw or 0) < 0,
            )


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        station_records(NUMBERS) | station_records(JSON_VALUES),
        min_size=40,
        max_size=60,
    )
)
def test_mixed_type_records_match_reference_parser(spark, raw):
    texts = [json.dumps(record) for record in raw]
    texts += [text[: len(text) * 2 // 3] for text in texts] + [
        text + text for text in texts
    ]
    parsed_df = cleaning.parse_station_rows(lines(spark, texts))
    columns = (
        "line_id element_no station_id connection_id power_kw is_operational".split()
    )
    assert values(parsed_df, *columns, "data_quality_error") == [
        row
        for line_id, text in enumerate(texts)
        for row in reference_parse_line(line_id, text)
    ]
