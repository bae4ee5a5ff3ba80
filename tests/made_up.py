"""Small test tables. All rows, including the corrupted ones, are synthetic."""

import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from chartwatch.sources.tables import SCHEMAS

# Daylight saving time starts in New York on this day: clocks skip from 02:00 to 03:00.
START_TIME = datetime(2025, 3, 9, 1, 30)

_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}


def timestamp_at(minutes: float = 0, microseconds: int = 0) -> datetime:
    return START_TIME + timedelta(minutes=minutes, microseconds=microseconds)


def make_control_chart(label: int, seed: int, length: int = 60) -> list[float]:
    """Generate a noisy series with one of the six patterns (Alcock and Manolopoulos 1999)."""
    rng = np.random.default_rng([label, seed])
    t = np.arange(length)
    a, b = rng.random(2)
    cycle = (10 + 5 * a) * np.sin(2 * np.pi * t / (10 + 5 * b))
    trend = (0.2 + 0.3 * a) * t
    shift = (7.5 + 12.5 * a) * (t >= 20 + 20 * b)
    pattern = [0, cycle, trend, -trend, shift, -shift][label]
    return (24 + 12 * rng.random(length) + pattern).round(4).tolist()


def text(label: int, seed: int, separator: str = ",", length: int = 60) -> str:
    return separator.join(map(str, make_control_chart(label, seed, length)))


def make_edge_case_texts(separator: str) -> list[str | None]:
    """Return synthetic series strings covering edge cases and intentionally malformed input."""
    valid_text = text(1, 0, separator)
    remaining_fields = text(2, 0, separator, 59)
    fields = "+5 5. .5 2.4e1 2E-3 1e-999 -0 "
    fields += "1e999 -1e999 NaN Infinity n/a 1_0 0x10 1d 1e . - ３ −1 1;5"
    return [
        *(
            f"{field}{separator}{remaining_fields}"
            for field in [*fields.split(), "9" * 400, "0" * 400, "", "\t"]
        ),
        *(text(3, 0, separator, length) for length in (1, 59, 61, 200)),
        *(
            f" \t{valid_text}\r\n",
            valid_text + separator * 3,
            f"{valid_text}{separator} {separator}",
            f"\ufeff{valid_text}",
        ),
        *(
            f"{valid_text}\u00a0",
            f"{valid_text}\x0b",
            f"\u2003{valid_text}\x1f\x85",
            f"{valid_text}\u2028",
        ),
        *(
            valid_text.replace(separator, delimiter)
            for delimiter in (f"\r{separator}", f" {separator} ", "\t")
        ),
        *(separator.join(["30"] * 60), None, "", " \t ", separator * 3),
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        **_make_corpus_tables(),
        **_make_file_tables(),
        **_make_topic_tables(rng),
        "feed_lines": [
            (n % 3, n // 3, line, timestamp_at(n, 999_999))
            for n, line in enumerate(
                make_edge_case_texts(",") + [text(n % 6, n) for n in range(12)]
            )
        ],
        "series_steps": _steps(rng),
        "saved_models": _make_models(),
        "events": _make_events(rng),
    }


def write_tables(
    data_dir: Path, tables: dict[str, list[tuple]], n_files: int = 1, seed: int = 0
) -> str:
    """Append rows, in random order, to the Parquet tables in a data directory."""
    for name, rows in tables.items():
        columns = [column.split() for column in SCHEMAS[name].split(",")]
        schema = pa.schema([(column, _TYPES[sql_type]) for column, sql_type in columns])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        random.Random(seed).shuffle(records)
        path = Path(data_dir, f"{name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        for file_idx in range(n_files):
            table = pa.Table.from_pylist(records[file_idx::n_files], schema)
            pq.write_table(table, path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def _make_corpus_tables() -> dict[str, list[tuple]]:
    files = [
        (1, "https://a.example/x", 8, timestamp_at(0)),
        (2, "https://b.example/x", None, timestamp_at(0)),
        (3, "https://b.example/x", 0, timestamp_at(0)),
        (4, "https://c.example/x", 2, timestamp_at(40)),
        (5, "https://c.example/x", 2, timestamp_at(50)),
        (6, "https://C.example/x", 3, timestamp_at(90)),
        (7, "https://C.example/x", -4, timestamp_at(45)),
    ]
    lines = [(1, n, line) for n, line in enumerate(make_edge_case_texts(" "))] + [
        (5, 0, "header")
    ]
    lines += [
        (corpus_id, n, text(n % 6, n, " "))
        for corpus_id in (2, 3, 7, 99)
        for n in (corpus_id, 100, 199, 599, 600)
    ]
    lines += [
        (corpus_id, n, text(n // 3 % 6, n, "  "))
        for corpus_id in (4, 6)
        for n in range(20)
    ]
    return {"corpus_files": files, "corpus_lines": lines + [(6, -1, text(0, 0, " "))]}


def _make_file_tables() -> dict[str, list[tuple]]:
    features, labels = [], []

    def add_file_pair(
        dataset_id: int, path_template: str, series: str | None, label: str | None
    ) -> None:
        features.append(
            (
                dataset_id,
                path_template.format("features"),
                series,
                timestamp_at(len(features)),
            )
        )
        labels.append(
            (
                dataset_id,
                path_template.format("labels"),
                label,
                timestamp_at(150 - len(labels)),
            )
        )

    for n, series in enumerate(make_edge_case_texts("\n")):
        add_file_pair(1, f"train/{{}}/{n}.csv", series, str(n % 6))
    for n, label in enumerate(
        [" 3\r\n", "4\n", "6", "-1", "03", "2.0", "２", "\ufeff1", "1\n2", "", None]
    ):
        add_file_pair(1, f"test/{{}}/{n}.csv", text(n % 5, n, "\n"), label)
    for split in ("train", "validate", "test"):
        for n in range(14):
            add_file_pair(
                2, f"{split}/{{}}/{n}.csv", text(n % 5, n % 10, "\n"), str(n % 5)
            )
    for file_name in (
        "07.csv",
        "7.CSV",
        "7.csv\n",
        "７.csv",
        "7xcsv",
        "9" * 18 + ".csv",
        "1" * 19 + ".csv",
    ):
        add_file_pair(1, f"train/{{}}/{file_name}", text(0, 0, "\n"), "0")
    add_file_pair(1, "old/train/{}/1.csv", text(0, 0, "\n"), "0")
    add_file_pair(1, "validate/{}/0.csv", text(0, 0, "\n"), "0")
    features.append((1, "train/features/500.csv", text(0, 1, "\n"), timestamp_at()))
    labels += [
        (1, "train/labels/501.csv", "1", timestamp_at()),
        (1, "train/features/500.csv", "1", timestamp_at()),
    ]
    ranges = [
        (1, "train", 0, 10**18),
        (1, "test", 0, 20),
        (3, "train", 5, 2),
        (3, "other", 0, 9),
    ]
    ranges += [(2, split, 1, 12) for split in ("train", "validate", "test")]
    return {"feature_files": features, "label_files": labels, "split_ranges": ranges}


def _make_topic_tables(rng: random.Random) -> dict[str, list[tuple]]:
    timestamp_keys = "09-03-2025 02:30:00|29-02-2024 23:59:59|29-02-2025 00:00:00|01-01-2025 24:00:00|"
    timestamp_keys += "01-01-2025 00:00:60|01-01-0000 00:00:00|1-1-2025 0:00:00|"
    timestamp_keys += "01-01-2025 00:00:00\n|Lüfter|"
    keys = [
        *timestamp_keys.encode().split(b"|"),
        None,
        b"\xff\xfe",
        b"\xed\xa0\x80",
        *[b"09-03-2025 01:00:00"] * 9,
    ]
    values = [line and line.encode() for line in make_edge_case_texts(",")] + [
        b"1,\xc3(",
        b"\xc0\xb1",
    ]
    values += [text(n % 6, n % 12).encode() for n in range(70)]
    inputs = [
        (
            n % 3,
            16_300 * (n % 3) + n * (n % 3 + 1) // 3,
            rng.choice(keys),
            value,
            timestamp_at(n - rng.choice([0, 0, 0, 13, 14, 3000])),
        )
        for n, value in enumerate(values)
    ]
    class_names = [
        b"Normal",
        b"Normal",
        b"Cyclic",
        b"Upward Shift",
        b"normal",
        b"Cyclic ",
        b"",
        None,
        b"\xff",
    ]
    delays = [
        timedelta(minutes=minutes, microseconds=micros)
        for minutes, micros in [(0, -1), (0, 0), (3, 5), (10, 0), (10, 1)]
    ]
    results = [
        (n % 2, 9000 * n, key, rng.choice(class_names), sent_at + rng.choice(delays))
        for n, (_, _, key, _, sent_at) in enumerate(rng.sample(inputs, 70))
    ]
    return {
        "input_messages": inputs,
        "result_messages": results + results[:9] + results[:1] * 30,
    }


def _steps(rng: random.Random) -> list[tuple]:
    lengths = {1: 780, 2: 60, 3: 59, 4: 190}
    steps = [
        (
            series_id,
            step,
            make_control_chart(step // 240 + 1, step // 60)[step % 60],
            timestamp_at(rng.randrange(90)),
        )
        for series_id, length in lengths.items()
        for step in range(length)
        if (series_id, step) != (4, 150)
    ]
    for series_id, step, reading, received_at in rng.sample(steps, 60):
        resent_reading = rng.choice(
            [reading, reading + 9, reading - 9, None, np.nan, np.inf, -np.inf]
        )
        steps.append(
            (
                series_id,
                step,
                resent_reading,
                rng.choice([received_at, timestamp_at(200), timestamp_at(-5)]),
            )
        )
    return steps + [
        (4, 150, np.nan, timestamp_at()),
        (2, 500, None, timestamp_at()),
        (5, 0, np.inf, timestamp_at()),
    ]


def _make_models() -> list[tuple]:
    def make_weights(seed: int) -> list[float]:
        return np.random.default_rng(seed).normal(0, 0.5, 546).tolist()

    return [
        (9, timestamp_at(10), 29.0, 9.0, make_weights(1)),
        (2, timestamp_at(45), 31.0, 11.0, make_weights(2)),
        (3, timestamp_at(45), 30.0, 10.0, make_weights(3)),
        (4, timestamp_at(50), None, 10.0, make_weights(4)),
        (5, timestamp_at(50), 30.0, 0.0, make_weights(4)),
        (6, timestamp_at(60), 30.0, np.nan, make_weights(4)),
        (7, timestamp_at(70), 30.0, 10.0, make_weights(4)[:400]),
        (8, timestamp_at(70), 30.0, 10.0, None),
        (10, timestamp_at(80), 30.0, 10.0, [None, *make_weights(4)[1:]]),
        (11, timestamp_at(80), 30.0, 10.0, [np.nan, *make_weights(4)[1:]]),
    ]


def _make_events(rng: random.Random) -> list[tuple]:
    events = [
        (n // 2, timestamp_at(rng.randrange(70)), n % 4 // 3, rng.uniform(0, 60))
        for n in range(300)
    ]
    invalid_events = [
        (1, None, 0, 1.0),
        (2, timestamp_at(), None, 1.0),
        (3, timestamp_at(), 0, None),
        (4, timestamp_at(), 0, np.nan),
    ]
    return events + events[:1] * 70 + invalid_events
