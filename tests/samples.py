"""Small test datasets. All rows are synthetic, including the corrupted messages."""

import json
import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dewpoint import schemas
from dewpoint.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from dewpoint.operators import sizing
from dewpoint.sources.files import Folder
from dewpoint.streaming.replay import Replay

NAN, INF = math.nan, math.inf

# 2026-06-19 at 00:00 and at 13:32 UTC.
MIDNIGHT_MS = 1_781_827_200_000
T0 = MIDNIGHT_MS + 13 * HOUR_MS + 32 * MINUTE_MS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("ms", "UTC"),
}


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows and a flat DDL schema. Timestamps are epoch milliseconds."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    return pa.Table.from_struct_array(
        pa.array(list(map(tuple, rows)), pa.struct(fields))
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def deliveries(folder: Folder, schema: str, *batches: Iterable[Sequence]) -> Replay:
    """Create a stream replay with one micro-batch per list of rows."""
    rows = [(*row, batch_id) for batch_id, batch in enumerate(batches) for row in batch]
    df = create_df(folder.spark, f"{schema}, parcel bigint", rows)
    return Replay(df, col("parcel"), folder, df.columns[:-1])


def message(*reading) -> str:
    return json.dumps(dict(zip(schemas.READING_FIELDS, reading)))


def write_tables(path: Path, **rows: list[tuple]) -> str:
    """Write every fleet table as Parquet. Omitted tables are written empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            create_arrow_table(schema, rows.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


def force_large_input_path(monkeypatch: pytest.MonkeyPatch) -> None:
    """Set the size thresholds to zero so that small inputs take the large-input code path."""
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(sizing, "TASK_ROWS", 0)


def awkward(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate three days of fleet data with a hot key, duplicates, ties and invalid values."""
    rng = random.Random(seed)
    events = _generate_edge_case_events(rng)
    ids = rng.sample(range(-500, 50_000), len(events))
    withdrawals = [
        (*fields, received_ms + rng.choice([-1, 0, 1, HOUR_MS, HOUR_MS + 1]))
        for *fields, received_ms in rng.choices(events, k=150)
    ]
    return {
        "sensor_readings": [(key, *row) for key, row in zip(ids, events)],
        "sensor_messages": [
            (key, row[-1], _generate_edge_case_payload(rng, row[:-1]))
            for key, row in zip(ids, events)
        ],
        "reading_withdrawals": [*withdrawals, *withdrawals[:20], (2, T0, 1.0, 1.0, T0)],
        "device_types": [
            (-1, "reserved"),
            (0, ""),
            (1, "busy"),
            (2, "Kühler"),
            (3, "Kühler"),
            (4, 'say "null" \\ '),
            (5, "\N{THERMOMETER}" * 100),
            (6, "silent"),
        ],
        "type_upserts": _generate_edge_case_upserts(rng),
    }


def _generate_edge_case_events(rng: random.Random) -> list[tuple]:
    def maybe_corrupt(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.03 else value

    burst_starts = [MIDNIGHT_MS + DAY_MS - 2 * MINUTE_MS]
    burst_starts += [MIDNIGHT_MS + rng.randrange(55 * HOUR_MS) for _ in range(45)]
    rows = []
    for _ in range(2000):
        type_id = rng.choice([1, 1, 1, 1, 0, 2, 3, 4, 5, 7, -9, 2**40])
        time = (rng.choice(burst_starts) + rng.randrange(6 * MINUTE_MS)) // 1000 * 1000
        daily_cycle = math.sin(time % DAY_MS / DAY_MS * math.tau)
        # Type 2 reports values at a much finer resolution than 0.01.
        digits, noise = (9, 0.002) if type_id == 2 else (2, 1)
        temperature = round(
            rng.gauss(type_id % 11 * 4 + 5 * daily_cycle, noise), digits
        )
        humidity = round(
            rng.gauss(95 - type_id % 11 * 9 - 8 * round(daily_cycle), 3 * noise), digits
        )
        rows.append(
            (
                maybe_corrupt(type_id, None, -1),
                maybe_corrupt(
                    time, None, 0, -1, time // 1000, time * 1000, time + 20 * MINUTE_MS
                ),
                maybe_corrupt(temperature, None, NAN, INF, -INF, -0.0, 0.0, 999.9),
                maybe_corrupt(humidity, None, NAN, -0.0, 0.0, -5.0, 6553.5),
                time + rng.choice([0, 0, 40, 40, 900, 5000, 70_000, 9 * HOUR_MS]),
            )
        )
    resends = [(*row[:-1], row[-1] + rng.choice([0, 3 * HOUR_MS])) for row in rows[:60]]
    duplicates = [(1, T0, 21.5, 90.0, T0 + 7)] * 1000
    return rng.sample(all_rows := rows + resends + duplicates, len(all_rows))


def _generate_edge_case_payload(rng: random.Random, reading: tuple) -> str | None:
    payload = message(*reading)
    variants = [
        None,
        " \n",
        payload[:-1],
        payload + payload,
        f"[{payload}]",
        f" {payload}\n",
        payload.replace('"', "'"),
        payload.replace("humidity", "Humidity"),
        payload.replace("{", '{"type_id": "x", "extra": {"humidity": [1]}, '),
        payload.replace("}", ', "temperature": true, "note": "a } b"}'),
        message(
            *(None if value is None else f" {json.dumps(value)}" for value in reading)
        ),
    ]
    return rng.choice(variants) if rng.random() < 0.2 else payload


def _generate_edge_case_upserts(rng: random.Random) -> list[tuple]:
    names = ["busy", "busy ", "Busy", "Kühler", "", "x" * 100] * 4 + [None, "x" * 101]
    renames = [
        (
            rng.randrange(70),
            MIDNIGHT_MS + rng.randrange(-2, 14) * 6 * HOUR_MS,
            rng.choice([1, 1, 1, 2, 4, 7, 7, -9, 20, None]),
            rng.choice(names),
        )
        for _ in range(90)
    ]
    # Each type ID shares a name with the next one, forming a chain.
    chain = [
        (1000 + 2 * link + offset, T0 + 7, 100 + link + offset, f"link {link}")
        for link in range(12)
        for offset in (0, 1)
    ]
    return [*renames, *chain, (2000, T0 + 7, 1, "renamed as the flood arrives")]
