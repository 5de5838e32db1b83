"""Build a small export of edge-case rows. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake import schemas

# Simulate data skew: one vehicle accounts for about half of the rows.
VEHICLES = ["hot"] * 8 + [
    "HOT",
    "hot ",
    "",
    "it's",
    "a/b=c%20",
    "é",
    "～",
    "\U0001f697",
]
ORGANIZATIONS = ["north", "north", "north", "North", "", None]
PERIODS = ["op_1", "op_10", "op_2", "op_3", "op_4", "op_5", "op_6", "OP_1", ""]
EVENTS = ["update"] * 12 + ["register", "register", "deregister", "UPDATE", None]
# Clusters around a city, the antimeridian, the North Pole and (0, 0), followed by invalid coordinates.
POSITIONS = [
    *[(52.5, 13.4)] * 12,
    *((52.5 + step / 2000, 13.4) for step in range(1, 6)),
    (-8.0, 179.9999),
    (-8.0, -179.9999),
    (90.0, 0.0),
    (89.9999, 120.0),
    (0.0, 0.0),
    (-0.0001, -0.0001),
    (-52.5, -166.6),
    (95.0, 13.4),
    (None, 13.4),
    (52.5, None),
    (math.nan, 13.4),
    (math.inf, 0.0),
]
MIDNIGHTS = [
    datetime(2024, 2, 25),
    *(datetime(2024, 3, day) for day in (5, 7, 11, 13, 16)),
]
# Time offsets at and around the thresholds used by the analyses.
OFFSET_SECONDS = [
    -900,
    -600,
    -300,
    -180,
    -30,
    -0.000001,
    0,
    0,
    0.000001,
    30,
    60,
    180,
    300,
    300.000001,
    600,
    1200.5,
    3600,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30T00:00:00Z",
    "2024-03-05 00:00:00",
    "2024-03-05T24:00:00Z",
]
MALFORMED_LINES = [
    "",
    " \t",
    "[]",
    "null",
    "12",
    "plain text",
    '{"event":',
    '{"data":{"id":7}}',
    '{"data":[]}',
    "{}{}",
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.choose = self.random.choice

    def time(self, midnights: list[datetime] = MIDNIGHTS) -> datetime:
        return self.choose(midnights) + timedelta(seconds=self.choose(OFFSET_SECONDS))

    def time_text(self, timestamp: datetime) -> str:
        zone = timezone(timedelta(minutes=self.choose([0, 0, 0, 330, -480])))
        return (
            timestamp.replace(tzinfo=timezone.utc)
            .astimezone(zone)
            .isoformat()
            .replace("+00:00", "Z")
        )

    def record(
        self,
        event: str | None,
        entity: str | None,
        entity_id: str | None,
        event_at: datetime,
    ) -> dict:
        at_text = self.time_text(event_at)
        data = {
            "id": entity_id,
            "location": dict(zip(("lat", "lng"), self.choose(POSITIONS)), at=at_text),
        }
        if entity == "operating_period":
            start = self.time()
            finish = self.time_text(
                start + timedelta(seconds=self.choose([-1, 0, 600, 86_400, 500_000]))
            )
            data = {
                "id": entity_id,
                "start": self.time_text(start),
                "finish": self.choose([finish] * 9 + [None]),
            }
        file_time = event_at + timedelta(hours=self.choose([-3, -3, -3, 0, 50]))
        file_name = self.choose(
            [f"{file_time:%Y-%m-%d}-{file_time.hour}-0-0-events.json"] * 20
            + ["undated.json", "x.JSON"]
        )
        fields = (event, entity, at_text, data, self.choose(ORGANIZATIONS), file_name)
        return dict(zip(schemas.RAW_RECORDS, fields))

    def raw_events(self) -> list[dict]:
        rows = [
            self.record(
                self.choose(EVENTS), "vehicle", self.choose(VEHICLES), self.time()
            )
            for _ in range(400)
        ]
        for period in PERIODS * 3:
            rows.append(
                self.record(
                    self.choose(["create", "create", None]),
                    "operating_period",
                    period,
                    self.time(),
                )
            )
        for vehicle in ("hot", "", "it's", "é"):
            for midnight in MIDNIGHTS:
                boundary_events = (
                    ("register", -900),
                    ("deregister", -0.000001),
                    ("register", 0),
                    ("deregister", 3600),
                )
                rows += [
                    self.record(
                        event, "vehicle", vehicle, midnight + timedelta(seconds=offset)
                    )
                    for event, offset in boundary_events
                ]
        rows += [{**self.choose(rows), "at_text": text} for text in INVALID_TIMESTAMPS]
        rows += [{**self.choose(rows), field: None} for field in ("data", "on_entity")]
        return (
            rows
            + self.random.sample(rows, 20)
            + [self.record("update", "vehicle", "hot", MIDNIGHTS[2])] * 120
        )

    def delivered(self) -> list[tuple[str, dict]]:
        """Generate a new batch of raw events in feed format, as (source file, record) pairs."""
        keys = ("event", "on", "at", "data", "organization_id")
        return [
            (row["source_file"], dict(zip(keys, row.values())))
            for row in self.raw_events()
        ]

    def feed_lines(self) -> list[tuple]:
        lines = [
            (file_name, json.dumps(record)) for file_name, record in self.delivered()
        ]
        lines += [(self.choose(lines)[0], line) for line in MALFORMED_LINES]
        return [(file_name, _replace_non_finite(line)) for file_name, line in lines]

    def raw_objects(self) -> list[tuple]:
        records = [record for _, record in self.delivered()]
        bodies = [
            _replace_non_finite(json.dumps(records[start::7])) for start in range(7)
        ]
        bodies += [
            bodies[0][:-1],
            "[null]",
            '[{"event":1}]',
            '[{"event":"1"}]',
            *MALFORMED_LINES,
        ]
        return [
            (f"2024-02-10/data-{index}.json", body) for index, body in enumerate(bodies)
        ]

    def stored_events(self) -> list[tuple]:
        def make_row(index: int) -> tuple:
            event_at = self.time(MIDNIGHTS[:4])
            flags = [self.random.random() < 0.2 for _ in range(4)]
            source_fields = (
                self.choose(EVENTS),
                event_at,
                self.choose(ORGANIZATIONS),
                self.choose(VEHICLES),
            )
            return (
                *source_fields,
                *self.choose(POSITIONS),
                index,
                self.choose([*PERIODS[:3], None]),
                *flags,
                event_at.date(),
                event_at,
            )

        return [make_row(index) for index in self.random.sample(range(2000), 600)]

    def stored_periods(self) -> list[tuple]:
        def make_row(period: str, duration_seconds: int | None) -> tuple:
            start = self.time(MIDNIGHTS[1:3])
            return (
                period,
                None,
                start,
                start,
                (
                    None
                    if duration_seconds is None
                    else start + timedelta(seconds=duration_seconds)
                ),
                start,
            )

        return [
            make_row(*period)
            for period in zip(
                PERIODS[1:], (600, 900, 4000, 86_400, 500_000, 0, -1, None)
            )
        ]

    def ends(self) -> tuple:
        return (
            self.time(),
            *self.choose(POSITIONS[10:]),
            self.time(),
            *self.choose(POSITIONS[10:]),
        )

    def stored_vehicles(self) -> list[tuple]:
        vehicles = [*sorted(set(VEHICLES))[1:], "retired"]
        timestamp = self.time()
        return [
            (
                vehicle,
                self.choose(ORGANIZATIONS),
                timestamp,
                timestamp,
                *self.ends(),
                timestamp,
            )
            for vehicle in vehicles
        ]

    def stored_op_stats(self) -> list[tuple]:
        pairs = self.random.sample(
            [
                (vehicle, period)
                for vehicle in sorted(set(VEHICLES))
                for period in PERIODS
            ],
            50,
        )
        return [
            (
                *pair,
                *self.ends(),
                self.choose([0.0, 0.0, 1.5, 7.0, None, math.nan]),
                self.time(),
            )
            for pair in pairs
        ]

    def run_requests(self) -> list[tuple]:
        modes = ["reload", "reload", "incremental", "full_refresh", "Reload", None]
        days = [
            "2024-03-05",
            "2024-03-12",
            "0001-01-01",
            "9999-12-31",
            "2024-02-30",
            "2024-3-5",
            None,
        ]
        choices = (modes, days, days, ["true", "false", "false", "True", None])
        return [
            (request_id, date(2024, 3, 1 + request_id % 20), *map(self.choose, choices))
            for request_id in range(80)
        ]


def _replace_non_finite(text: str) -> str:
    return text.replace("NaN", "null").replace("Infinity", "1e300")


def write_edge_case_export(folder: Path, seed: int = 1, is_empty: bool = False) -> None:
    tables = {
        "feed_lines": schemas.FEED_LINES,
        "raw_events": schemas.RAW_RECORDS,
        "raw_objects": schemas.RAW_OBJECTS,
        "run_requests": schemas.RUN_REQUESTS,
        "stored_events": schemas.VEHICLES_EVENTS,
        "stored_op_stats": schemas.VEHICLES_OP_STATS,
        "stored_periods": schemas.OPERATING_PERIODS,
        "stored_vehicles": schemas.VEHICLES,
    }
    generator = _RowGenerator(seed)
    for name, schema in tables.items():
        rows = [] if is_empty else getattr(generator, name)()
        row_dicts = [
            row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
            for row in rows
        ]
        arrow_schema = to_arrow_schema(StructType.fromDDL(schemas.to_ddl(schema)))
        pq.write_table(
            pa.Table.from_pylist(row_dicts, arrow_schema), folder / f"{name}.parquet"
        )
