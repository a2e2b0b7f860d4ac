"""Small synthetic input tables that consist mostly of edge cases.

Values are sampled from short lists, so nulls, ties, duplicates, signed zeros and boundary values
occur frequently.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gridrisk import schemas
from gridrisk.sources.tables import DECLARED_SCHEMAS
from tests.support import make_timestamp

STATION_IDS = [None, -5, *range(28), 2**60]
CONNECTION_IDS = [None, 1, 2]
ZONE_COORDINATES = [-0.1, -0.0, 0.0, 0.1, 0.3]
TEXTS = [
    None,
    "",
    " oslo ",
    "OSLO",
    "Tromsø",
    "two\nlines",
    'a "quote":null',
    "long " * 60,
]
TIMESTAMPS = [
    None,
    make_timestamp(1),
    make_timestamp(2, 0, 0, 0, 500),
    make_timestamp(3, 0, 1),
    make_timestamp(5, 23, 59, 59),
    make_timestamp(20),
]
RUN_TIMES = [
    make_timestamp(1),
    make_timestamp(2),
    make_timestamp(2, 12),
    make_timestamp(3, 0, 0, 0, 1),
    make_timestamp(6, 23, 59, 59),
    make_timestamp(7),
    make_timestamp(9),
    make_timestamp(9, 12),
]
LANDING_TIMES = [
    make_timestamp(20, 23, 59, 59),
    make_timestamp(22),
    make_timestamp(22, 0, 0, 1),
    make_timestamp(25),
    datetime(2026, 3, 2, tzinfo=UTC),
]
FORECAST_KEYS = {
    "issued_at": [
        make_timestamp(1),
        make_timestamp(1, 23),
        make_timestamp(4),
        *(make_timestamp(28) + timedelta(1, 0, micros) for micros in (0, 1)),
    ],
    "forecast_date": [date(2026, 2, 3), *(date(2026, 3, day) for day in (1, 2, 8, 9))],
}
CONDITIONS = [None, "Thunderstorm", "Snow", "Snow ", "Rain", "rain", "Clear", ""]
TIMESTAMP_STRINGS = [
    None,
    "pending",
    "2026-02-01",
    "2026-02-03T00:01:00",
    "2026-02-03T02:01:00.750+02:00",
    "2026-02-05T12:01:00Z",
    "2026-02-09T00:00:00Z",
    "2026-02-20T00:00:00Z",
    "2026-03-01T00:00:00+00:00",
]
INVALID_LINES = ["", " \t", "{oops", '{"ID": 1} x', "7", "null", '[{"ID": 1}]', "{}"]

CHOICES_BY_COLUMN = {
    "latitude": [None, 0.0, 0.0003, 0.0006, 0.001, 0.04, 0.05, 0.25, 95.0],
    "longitude": [None, -0.0, 0.0, 0.0002, -0.04, 0.15],
    "lat_round": [None, 0.8, 2.0, *ZONE_COORDINATES * 2],
    "lon_round": [None, *ZONE_COORDINATES * 2],
    "power_kw": [None, -1.9, 0.0, 1.9, 50.0, 50.1, 150.0, 350.0],
    "data_quality_error": [True, False, False, False, False],
    "is_current": [False, True, True, True, True],
    "is_operational": [None, False, True, True],
    "operator_id": [None, 1, 1],
    "condition": CONDITIONS,
    "temperature_f": [None, -10.25, 19.99, 20.0, 95.0, 95.01],
    "wind_speed": [None, 0.0, 8.9408, 9.0, 20.0, 20.01],
}
CHOICES_BY_TYPE = {
    schemas.BIGINT: [None, 1, 50],
    schemas.BOOLEAN: [None, False, True],
    schemas.DOUBLE: [None, -0.0, 0.0, 32.5],
    schemas.TEXT: TEXTS,
    schemas.TIME: TIMESTAMPS,
}


def write_tables(output_dir: Path, seed: int = 0, empty: bool = False) -> None:
    """Write all input tables as Parquet. If ``empty`` is set, write their schemas with no rows."""
    for name, table in _DataGenerator(seed).tables().items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )


class _DataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self):
        connection_keys = {"station_id": STATION_IDS, "connection_id": CONNECTION_IDS}
        zone_keys = {
            "lat_round": sorted(set(ZONE_COORDINATES)),
            "lon_round": sorted(set(ZONE_COORDINATES)),
        }
        locations = list(product(*zone_keys.values()))
        watermarks = {
            "ev_stations": "2026-02-25T00:00:00.5+00:00",
            "weather": "2026-02-22T00:00:00Z",
        }
        return {
            "ev_stations": self.cleaned(
                "ev_stations", **connection_keys, valid_from=RUN_TIMES[:2]
            ),
            "station_runs": self.cleaned(
                "station_runs", **connection_keys, run_at=RUN_TIMES
            ),
            "zone_weather": self.cleaned(
                "zone_weather", **zone_keys, processed_at=RUN_TIMES[:2]
            ),
            "weather_runs": self.cleaned(
                "weather_runs", **zone_keys, run_at=[*RUN_TIMES[1:], make_timestamp(10)]
            ),
            "station_lines": self.lines("ev", self.station_line),
            "weather_lines": self.lines("weather", self.weather_line),
            "station_feed": pa.Table.from_pylist(
                self.shuffled(map(self.listing, range(120)))
            ),
            "weather_feed": pa.Table.from_pylist(list(map(self.answer, locations))),
            "ingest_state": pa.table(
                {
                    "state_key": [
                        f"state/{name}_last_ingestion.json" for name in watermarks
                    ],
                    "raw_text": [
                        json.dumps({"last_ingestion_utc": t})
                        for t in watermarks.values()
                    ],
                }
            ),
            "station_feed_next": pa.Table.from_pylist(
                self.shuffled(map(self.listing, range(90)))
            ),
            "weather_feed_next": pa.Table.from_pylist(
                list(map(self.answer, locations))
            ),
            "weather_forecasts": self.cleaned(
                "weather_forecasts", **zone_keys, **FORECAST_KEYS
            ),
            "maintenance_crews": pa.table(
                {
                    "crew_id": range(6),
                    "visits_per_day": [2, 1, None, 0, -1, 3],
                    "area_lat": [0, 0, 0, -1, -1, None],
                    "area_lon": [0] * 6,
                }
            ),
        }

    def shuffled(self, rows):
        rows = list(rows)
        return self.random.sample(rows, len(rows))

    def value(self, column):
        if column in ("valid_from", "processed_at"):
            return self.pick(TIMESTAMPS[1:])
        return self.pick(
            CHOICES_BY_COLUMN.get(column)
            or CHOICES_BY_TYPE[schemas.COLUMN_TYPES[column]]
        )

    def cleaned(self, table_name, **key_values):
        """Generate zero to three identical rows per key, often reusing the previous key's values."""
        schema = DECLARED_SCHEMAS[table_name]
        rows = []
        record = None
        sampled_columns = [
            column for column in schema.names if column not in FORECAST_KEYS
        ]
        for key in product(*key_values.values()):
            if record is None or self.random.random() < 0.7:
                record = {column: self.value(column) for column in sampled_columns}
            signed_key = (
                self.pick([0.0, -0.0]) if repr(part) == "-0.0" else part for part in key
            )
            rows += [record | dict(zip(key_values, signed_key))] * self.pick(
                [0, 0, 1, 1, 1, 3]
            )
        return pa.Table.from_pylist(self.shuffled(rows), to_arrow_schema(schema))

    def members(self, fields):
        record = {}
        for field in fields:
            *parents, leaf = field.path.split(".")
            node = record
            for name in parents:
                node = node.setdefault(name, {})
            is_timestamp = field.type == schemas.TIME
            node[leaf] = (
                self.pick(TIMESTAMP_STRINGS)
                if is_timestamp
                else self.value(field.column)
            )
        return record

    def station(self):
        def make_connection():
            connection = self.members(schemas.CONNECTION_FIELDS)
            return self.pick(
                [None] + [connection | {"ID": self.pick(CONNECTION_IDS)}] * 4
            )

        record = self.members(schemas.STATION_FIELDS)
        record["AddressInfo"]["Country"]["ISOCode"] = self.pick(
            [None, "us", "US", "US", "US"]
        )
        connections = [make_connection() for _ in range(self.pick([0, 1, 1, 2, 3]))]
        station_id = self.pick(STATION_IDS + [1] * 20)
        return record | {
            "ID": station_id,
            "Connections": self.pick([None] + [connections] * 8),
        }

    def listing(self, position):
        modified_at = self.pick(
            [None, make_timestamp(1), make_timestamp(25, 0, 0, 0, 1), *LANDING_TIMES]
        )
        station = self.pick([None] + [self.station()] * 15)
        return {
            "feed_pos": position - 20,
            "modified_at": modified_at,
            "station": station,
        }

    def response(self):
        entries = [
            {"main": self.pick(CONDITIONS), "description": self.pick(TEXTS)}
            for _ in "ab"
        ]
        return {
            "weather": self.pick(
                [None, [], entries[:1], entries[:1], entries, [None, *entries]]
            ),
            "main": {
                "temp": self.pick([None, -6.67, -20.0, 35.0, 35.012]),
                "humidity": 40,
            },
            "wind": {"speed": self.value("wind_speed")},
        }

    def answer(self, location):
        status = self.pick([None, 500, 200, 200, 200])
        response = self.pick([None] + [self.response()] * 6)
        return {
            "lat": location[0],
            "lon": location[1],
            "http_status": status,
            "response": response,
        }

    def spoiled(self, value):
        """Randomly drop fields, replace list items, and stringify or corrupt numbers."""
        if isinstance(value, dict):
            return {
                k: self.spoiled(v)
                for k, v in value.items()
                if self.random.random() > 0.03
            }
        if isinstance(value, list):
            return [self.pick([7] + [self.spoiled(item)] * 15) for item in value]
        if type(value) in (int, float) and self.random.random() < 0.06:
            return self.pick([str(value), f"{value}x", math.nan])
        return value

    def station_line(self):
        return json.dumps(self.spoiled(self.station()))

    def weather_line(self):
        metadata = {
            "_lat_round": self.pick(ZONE_COORDINATES),
            "_lon_round": self.pick(ZONE_COORDINATES),
            "_ingested_at": self.pick(TIMESTAMP_STRINGS),
        }
        return json.dumps(self.spoiled(self.response() | metadata))

    def lines(self, source, make_line):
        raw_lines = [make_line() for _ in range(300)] + INVALID_LINES
        raw_lines = self.shuffled(raw_lines + raw_lines[:20] + raw_lines[:1] * 100)
        rows = []
        for i, line in enumerate(raw_lines):
            landed_at = LANDING_TIMES[i * len(LANDING_TIMES) // len(raw_lines)]
            file_name = self.pick(["a.json"] * 5 + ["b.json"] * 5 + ["b.json.tmp"])
            object_key = f"{source}/{landed_at:%Y/%m/%d}/{file_name}"
            line_id = (i - 30) ** 7
            rows.append(
                dict(
                    zip(schemas.RAW_LINES.names, (line_id, object_key, landed_at, line))
                )
            )
        return pa.Table.from_pylist(
            self.shuffled(rows), to_arrow_schema(schemas.RAW_LINES)
        )
