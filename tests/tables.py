"""Small synthetic sensor tables for tests. Many rows are intentionally malformed."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugeline.plans.inputs import CHANGES, FILES, LINES, MESSAGES, READINGS

NAN, INF = math.nan, math.inf

_READING_FIELDS = [
    ("id", pa.string()),
    ("ts", pa.int64()),
    ("temperature", pa.float64()),
]
ARROW_SCHEMAS = {
    READINGS: pa.schema(
        [("seq", pa.int64()), *_READING_FIELDS, ("delivery", pa.int32())]
    ),
    LINES: pa.schema(
        [("seq", pa.int64()), ("file_name", pa.string()), ("line", pa.string())]
    ),
    FILES: pa.schema(
        [("file_id", pa.int64()), ("file_name", pa.string()), ("body", pa.string())]
    ),
    CHANGES: pa.schema([("seq", pa.int64()), ("is_add", pa.bool_()), *_READING_FIELDS]),
    MESSAGES: pa.schema(
        [
            ("offset_no", pa.int64()),
            ("partition_no", pa.int64()),
            ("appended_at", pa.timestamp("us", "UTC")),
            ("msg_key", pa.binary()),
            ("payload", pa.binary()),
        ]
    ),
}

# Ten minutes before a UTC midnight, so that the rows span two days.
START_TS = 1_709_164_200

PLAIN_IDS = ["sensor_2", "north_pump_7", "pump_pump_8"]
EDGE_CASE_IDS = [
    None,
    "",
    "_",
    "___",
    "_a__b__",
    "null",
    " sensor_1",
    "Sensor_1",
    "sensor_1 ",
    "#7",
]
SPECIAL_CHARACTER_IDS = [
    "bay, 4",
    'pipe_3"',
    '"open',
    "back\\slash",
    "two\nlines",
    "cr\rinside",
    "\N{ZERO WIDTH NO-BREAK SPACE}marked",
]
# The first two are the NFC and NFD forms of the same word. The last four are two hash-collision pairs.
UNICODE_AND_COLLIDING_IDS = [
    "s\N{LATIN SMALL LETTER E WITH ACUTE}choir",
    "se\N{COMBINING ACUTE ACCENT}choir",
    "\U0001f321_room",
    "\N{FULLWIDTH TILDE}",
    "Aa",
    "BB",
    "AaAa",
    "BBBB",
]
EDGE_CASE_TIMES = [None, 0, -1, 1, 7, 2**32, START_TS * 1000, -(2**63), 2**63 - 1]
EDGE_CASE_TEMPERATURES = [None, None, 0.0, -0.0, 1.5e7, 2.5e-4, -40.0, 9999999.0, 0.001]
EDGE_CASE_RECORDS = [
    "",
    ",",
    ",,",
    " ; ,",
    '"","",""',
    "id,timestamp,temperature",
    "sensor_1",
    "sensor_1,{ts}",
    "sensor_1,{ts},",
    "sensor_1,,20",
    "sensor_1,{ts},20,",
    "sensor_1,{ts},20,battery=low",
    "sensor_1, {ts}, 20",
    "sensor_1,+{ts},\t20.5 ",
    "sensor_1,{ts}.0,20",
    "sensor_1,{ts}\n,20",
    "sensor_1,9223372036854775808,20",
    "sensor_1,\N{ARABIC-INDIC DIGIT THREE},20",
    "sensor_1,{ts},20\r",
    "sensor_1,{ts}, ",
    "sensor_1,{ts},.5",
    "sensor_1,{ts},5.",
    "sensor_1,{ts},.",
    "sensor_1,{ts},3.35E+01",
    "sensor_1,{ts},1e",
    "sensor_1,{ts},20d",
    "sensor_1,{ts},0x10",
    "sensor_1,{ts},nan",
    "sensor_1,{ts},inf",
    "sensor_1,{ts},20\N{NO-BREAK SPACE}",
    "sensor_1,{ts},20\N{DEGREE SIGN}C",
    "sensor_9,{ts},-NaN",
    "sensor_8,{ts},+Infinity",
    "sensor_7,{ts},1e999",
    "sensor_1;{ts};20",
    '"sensor_1","{ts}"," 20 "',
    '"sensor_1" ,{ts},20',
    '"sensor_1,{ts},20',
    '"sensor_1"",{ts},20',
    'sensor_1,{ts},"20',
]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> str:
    """Write ``rows`` to a single Parquet file using the schema of ``table_name``."""
    schema = ARROW_SCHEMAS[table_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )
    return str(path)


def write_empty_tables(output_dir: Path) -> str:
    for table_name in ARROW_SCHEMAS:
        write_table(output_dir / f"{table_name}.parquet", table_name, [])
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 11) -> str:
    """Write unsorted, skewed tables: one sensor has a third of the rows, and deliveries overlap in ``seq``."""
    rng = random.Random(seed)
    readings = _generate_readings(rng, 600)
    seqs = sorted(rng.sample(range(-(2**20), 2**40), 600))
    deliveries = [
        rng.choice([2, 5, 9]) if rng.random() < 0.05 else (2, 5, 9)[n // 200]
        for n in range(600)
    ]
    # A reading may arrive in a later delivery than its neighbours, but never in an earlier one.
    deliveries = [
        max(delivery, (2, 5, 9)[n // 200]) for n, delivery in enumerate(deliveries)
    ]
    tables = {
        READINGS: [
            (seq, *reading, delivery)
            for seq, reading, delivery in zip(seqs, readings, deliveries)
        ],
        LINES: [
            (seq, f"hour-{n // 100}.txt", line)
            for n, (seq, line) in enumerate(zip(seqs, _generate_lines(rng, 300)))
        ],
        MESSAGES: _generate_messages(rng),
        FILES: _generate_files(rng, readings),
        CHANGES: _generate_changes(rng, seqs),
    }
    # Add a delivery with no valid rows.
    tables[READINGS].append((2**41, None, None, None, 7))
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        write_table(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)


def _generate_readings(rng: random.Random, count: int) -> list[tuple]:
    readings, current_ts = [], START_TS
    while len(readings) < count:
        current_ts += (
            rng.choice([0, 0, 0, 1, 1, 2, 3, 9])
            if rng.random() > 0.01
            else rng.choice([59, 60, 61])
        )
        sensor_ids = rng.choice(
            [
                ["sensor_1"],
                PLAIN_IDS,
                EDGE_CASE_IDS + SPECIAL_CHARACTER_IDS + UNICODE_AND_COLLIDING_IDS,
            ]
        )
        ts = current_ts - rng.choice([0] * 12 + [1, 2, 5, 11, 40, 400, 90_000])
        temperature = round(
            rng.gauss(40, 2) + rng.choice([0] * 30 + [-25, 12, 80]),
            rng.choice([0, 1, 2]),
        )
        if rng.random() < 0.06:
            ts = rng.choice(EDGE_CASE_TIMES)
        if rng.random() < 0.1:
            temperature = rng.choice(
                EDGE_CASE_TEMPERATURES
                + ([NAN, INF, -INF] * 4 if len(sensor_ids) > 3 else [])
            )
        is_duplicate = readings and rng.random() < 0.06
        readings.append(
            rng.choice(readings)
            if is_duplicate
            else (rng.choice(sensor_ids), ts, temperature)
        )
    return readings


def _record(rng: random.Random, reading: tuple) -> str:
    sensor_id, ts, temperature = (
        "" if value is None else str(value) for value in reading
    )
    if rng.random() < (0.7 if set(sensor_id) & set(',"') else 0.05):
        sensor_id = '"' + sensor_id.replace('"', '""') + '"'
    return f"{sensor_id},{ts},{temperature.replace('nan', 'NaN').replace('inf', 'Infinity')}"


def _generate_lines(rng: random.Random, count: int) -> list[str]:
    lines = [_record(rng, reading) for reading in _generate_readings(rng, count)]
    for template in EDGE_CASE_RECORDS:
        lines.insert(
            rng.randrange(count), template.format(ts=START_TS + rng.randrange(600))
        )
    return lines


def _generate_messages(rng: random.Random) -> list[tuple]:
    payloads = [line.encode() for line in _generate_lines(rng, 300)] + [
        None,
        b"\xff,1,2",
        b"sensor_1,1,2\xc3",
        b"\xed\xa0\x80,1,2",
    ]
    offsets = {0: 40, 3: 2**32 - 20, 7: -70}
    messages = []
    for n, payload in enumerate(payloads):
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1] * 20 + [2, 64, 200])
        appended_at = (START_TS + 4 * n) * 10**6 + rng.randrange(10**6)
        messages.append(
            (
                offsets[partition],
                partition,
                appended_at,
                rng.choice([None, b"sensor_1"]),
                payload,
            )
        )
    return messages + rng.choices(messages, k=40)


def _generate_files(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    bodies = [
        "",
        "\n",
        "\r\n",
        "\r",
        "\n\n",
        "a,1,2\r\r\n",
        "a,1,2\n\n",
        "a,1,2\ra,2,3",
        "a,1,2\na,1,3\n",
    ]
    for _ in range(25):
        sampled_readings = [
            (sensor_id, ts, rng.choice([t, t, 21.5]))
            for sensor_id, ts, t in rng.sample(readings, 4)
        ]
        lines = [
            _record(rng, reading)
            for reading in sampled_readings + _generate_readings(rng, 2)
        ]
        bodies.append(
            "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)[
                : rng.choice([None, -1])
            ]
        )
    return [
        (3 * n, f"log-{n % 7}.txt", body) for n, body in enumerate(bodies + bodies[-2:])
    ]


def _generate_changes(rng: random.Random, seqs: list[int]) -> list[tuple]:
    edge_cases = [
        ("sensor_1", START_TS, 0.0),
        ("sensor_1", START_TS, -0.0),
        (None, None, NAN),
        ("sensor_2", 5, INF),
    ]
    readings = (
        _generate_readings(rng, 70)
        + edge_cases * 3
        + [("sensor_1", START_TS + 1, 44.5)] * 40
    )
    return [(seq, rng.random() < 0.58, *rng.choice(readings)) for seq in seqs[:400]]
