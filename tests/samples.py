"""Builders for small test inputs. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from celltide.sources.dataset import TABLE_SCHEMAS
from celltide.sources.topics import FolderTopics

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}

# One hour before the New York DST transition from 02:00 to 03:00.
START_TIME = datetime(2025, 3, 9, 1)


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_time_key(timestamp: datetime) -> str:
    return timestamp.strftime("%S%Y-%m-%d %H:%M:%S")


def make_arrow_table(rows: list[tuple], ddl: str) -> pa.Table:
    fields = [field.split() for field in ddl.split(",")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.table(
        {
            name: pa.array(c, _ARROW_TYPES[dtype])
            for (name, dtype), c in zip(fields, columns)
        }
    )


def make_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``ddl`` is a DDL schema or the name of a dataset table."""
    ddl = TABLE_SCHEMAS.get(ddl, ddl)
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def encode_event(*fields: str) -> bytes:
    return "\x01".join(fields).encode()


def encode_envelope(
    rowkey: str, cells: dict, filename: str = "a", tablename: str = "t"
) -> bytes:
    record = {"data": {rowkey: cells}, "filename": filename, "tablename": tablename}
    return json.dumps(record).encode()


def make_messages(payloads: list[bytes | None], topic: str = "in") -> list[tuple]:
    """Build message rows for a single partition, with timestamps one second apart."""
    return [
        (topic, 0, offset, timestamp_at(offset), payload)
        for offset, payload in enumerate(payloads)
    ]


class TopicFeed:
    """A folder-backed test topic. Each ``deliver`` call writes one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir(parents=True)
        self.folder, self.deliveries = folder, 0
        self.topics = FolderTopics(spark, str(folder), files_per_batch=1)

    def deliver(self, rows: list[tuple] | pa.Table) -> None:
        table = (
            rows
            if isinstance(rows, pa.Table)
            else make_arrow_table(rows, TABLE_SCHEMAS["sensor_messages"])
        )
        path = self.folder / f"{self.deliveries:03d}.parquet"
        pq.write_table(table, path)
        # The file stream source orders files by modification time, which has coarse resolution.
        mtime = datetime.now().timestamp() - 1000 + self.deliveries
        os.utime(path, (mtime, mtime))
        self.deliveries += 1


def write_dataset(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a dataset folder. Tables missing from ``tables`` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_dataset(folder: Path) -> str:
    """Write a dataset with few keys and many ties, duplicates and bad values, so edge cases overlap."""
    rng = _RandomSampler(7)
    return write_dataset(
        folder,
        {
            **_make_behavior_tables(rng),
            **_make_rating_tables(rng),
            **_make_sensor_tables(rng),
            **_make_cell_tables(rng),
            "sensor_readings": _make_sensor_readings(rng),
        },
    )


class _RandomSampler(random.Random):
    def mostly(
        self, common_values: list, edge_cases: list, edge_case_rate: float = 0.2
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )


_CELL_VALUES = [
    "0.5",
    "0.25",
    "1e-3",
    "2",
    None,
    "",
    "NaN",
    "ERR",
    "0,37",
    " 0.5 ",
    ".5",
    "5.",
    "1e25",
]
_CELL_VALUES += [
    "-0.0",
    "5E-19",
    "4.9e-19",
    "\t1",
    "1d",
    "0x10",
    "1_0",
    "é",
    "😀",
    "\uffff",
    "+7",
]
_ROW_KEYS = [make_time_key(timestamp_at(3595 + second)) for second in range(12)]
_MALFORMED_ROW_KEYS = [
    "calib;3",
    "",
    "002025-02-30 00:00:00",
    "012025-03-09 01:00:02",
    "2025-03-09 01:00:02",
]


def _make_event_fields(rng: _RandomSampler) -> list[str]:
    int_edge_cases = [
        "",
        "x",
        "3.0",
        "+2",
        " 4 ",
        "\t4",
        "-5",
        "2147483647",
        "2147483648",
        "٣",
        "1_0",
    ]
    return [
        rng.mostly(
            [f"U{n:07d}" for n in range(6)],
            ["U1U2", "u0000004", "12", *int_edge_cases],
            0.15,
        ),
        rng.mostly(["1", "2", "5", "0", "-1"], int_edge_cases, 0.1),
        rng.mostly(
            [f"D{n:07d}" for n in range(14)],
            ["DD7", "d7", "D12345678", *int_edge_cases],
            0.1,
        ),
        rng.mostly(
            ["2025-03-09 02:30:00", "2025-03-10 23:59:59", "1969-12-31 23:59:59"],
            [
                "",
                "2025-02-30 00:00:00",
                "2025-3-9 1:00:00",
                "2025-03-09T01:00:00",
                "2025-03-09 24:00:00",
            ],
        ),
    ]


def _make_message_rows(
    rng: _RandomSampler, payloads: list[bytes | None], topics: list[str]
) -> list[tuple]:
    offsets, rows = Counter(), []
    for payload in payloads:
        topic_partition = (
            rng.mostly(topics[:-1], topics[-1:], 0.05),
            rng.mostly([0], [1, 2], 0.4),
        )
        offsets[topic_partition] += rng.mostly([1], [2, 40_000], 0.05)
        rows.append(
            (
                *topic_partition,
                offsets[topic_partition],
                timestamp_at(3590 + rng.randrange(60) / 2),
                payload,
            )
        )
    return rows


def _make_behavior_tables(rng: _RandomSampler) -> dict[str, list[tuple]]:
    malformed = [
        None,
        b"",
        b"\xff\x01a\x01b\x01c",
        encode_event("a", "b", "c"),
        encode_event(*"abcde"),
        b"\x01\x01\x01",
    ]
    payloads = [
        rng.mostly([encode_event(*_make_event_fields(rng))], malformed, 0.1)
        for _ in range(400)
    ]
    log_lines = [
        rng.mostly([""], [" \t", "\xa0"])
        + "\x01".join(_make_event_fields(rng))
        + rng.mostly([""], ["\r"])
        for _ in range(150)
    ]
    scan_rows = []
    for rowkey in [*map(str, range(95)), "007", "x9", "9" * 19]:
        cells = list(zip(["Uid", "behavior", "Aid", "Time"], _make_event_fields(rng)))
        cells += rng.mostly(
            [[]], [[("behavior", None)], [("Uid", "U3")], [("uid", '\\"\n')]]
        )
        lines = [
            json.dumps({"columnFamily": "INFO", "qualifier": q, "value": v})
            for q, v in cells
        ]
        lines += rng.mostly(
            [[]], [[""], ["null"], ["[]"], ["{}"], ['{"qualifier": "A'], ["{} {}"]]
        )
        scan_rows.append((rowkey, "\n".join(lines[rng.mostly([0], [1], 0.1) :])))
    return {
        "behavior_messages": _make_message_rows(
            rng, payloads, ["behavior", "behavior_test"]
        ),
        "behavior_log": [
            (f"logs/{n % 3}.log", n, line)
            for n, line in enumerate([*log_lines, "", "x"])
        ],
        "behavior_scan": scan_rows,
    }


def _make_rating_tables(rng: _RandomSampler) -> dict[str, list[tuple]]:
    users = [*range(12), -5, 2**40]
    items = [*range(14), 12345678, -(2**35)]
    start = datetime(2025, 2, 16, 21)
    timestamps = [
        start + timedelta(seconds=1800 * n + offset)
        for n in range(14)
        for offset in (0, 0, 0.5)
    ]
    history = [
        (
            rng.mostly(users, [7], 0.33),
            rng.choice(items),
            rng.mostly([1, 2, 5], [0, -1]),
            rng.mostly(timestamps, [None, datetime(1969, 12, 31, 23, 59, 59)], 0.1),
        )
        for _ in range(160)
    ]

    def make_vector() -> list[float | None]:
        edge_cases = [
            [0.0] * 8,
            [0.5] * 8,
            [0.5] * 7,
            [],
            [float("nan")] * 8,
            [None] + [1.0] * 7,
        ]
        return rng.mostly(
            [[rng.randrange(-4, 5) / 4 for _ in range(8)]], edge_cases, 0.4
        )

    return {
        "rating_history": [
            *history,
            *history[:20],
            (99, 1, -1, start),
            (98, 77, 0, None),
        ],
        "user_factors": [
            (user, make_vector()) for user in [0, 1, 2, 3, 4, 5, 7, 12, -5, 123456789]
        ],
        "item_factors": [(item, make_vector()) for item in [*range(2, 20), 12345678]],
    }


def _data(rng: _RandomSampler) -> object:
    columns = ["INFO:0x00010001", "INFO:0x00010002", "META:note", ":"]
    cells = {
        name: rng.choice([*_CELL_VALUES, 0.75, 3, True])
        for name in columns
        if rng.random() < 0.6
    }
    key = rng.mostly(_ROW_KEYS, _MALFORMED_ROW_KEYS, 0.15)
    malformed = [
        {},
        None,
        [1],
        "x",
        {key: "offline"},
        {key: None},
        {key: cells, "0": {}},
    ]
    return rng.mostly(
        [{key: cells}], [*malformed, {key: {"INFO": "1"}}, {key: {"a:b:c": "1"}}], 0.15
    )


def _make_sensor_tables(rng: _RandomSampler) -> dict[str, list[tuple]]:
    files = ["data/a.txt", "data/b ü+%20.txt", "data/A.txt", "007"]
    tables = ["plant:rig0000", "plant:rig0001", "plant:Rig0001", ""]

    def make_payload() -> bytes | None:
        tags = {
            "filename": rng.mostly([*files, "data/stray.txt"], [None], 0.03),
            rng.mostly(["tablename"], ["Tablename"], 0.03): rng.mostly(
                tables[:2], tables[2:]
            ),
        }
        text = json.dumps({"data": _data(rng), **tags, "uptime": 1.5}).replace(
            "0.75", "0.750"
        )
        malformed = [
            None,
            b"",
            b"\xc3(",
            b"[1]",
            b"null",
            text[:-9].encode(),
            f"{text} x".encode(),
        ]
        return rng.mostly([text.encode()], malformed, 0.08)

    def make_line() -> str:
        stale_tags = rng.mostly(
            [{}], [{"filename": "old", "tablename": None, "shift": 2}], 0.1
        )
        text = json.dumps({**stale_tags, "data": _data(rng)})
        return rng.mostly(
            [text], [f"\t{text}\u3000", text[:-1], "restart", "{}", f"{text}}}"], 0.15
        )

    lines = [
        (name, 3 * n, rng.mostly(tables[:1], tables[1:]), make_line())
        for name in files
        for n in range(25)
    ]
    lines += [(files[0], 31, tables[0], " \t"), ("data/blank.txt", 1, tables[0], "")]
    registrations = [
        (files[0], 3590),
        (files[0], 3605),
        (files[1], 3600),
        (files[2], 3500),
        ("gone", 0),
    ]
    manifest = [
        (name, key, timestamp_at(second))
        for name, second in registrations
        for key in rng.sample(
            _ROW_KEYS + _MALFORMED_ROW_KEYS, 2 if name == files[2] else 12
        )
    ]
    payloads = [make_payload() for _ in range(220)] + [
        encode_envelope("k", {}, files[0], "plant:standby")
    ]
    return {
        "sensor_messages": _make_message_rows(
            rng, payloads, ["sensor_main", "sensor_aux", "sensor_test"]
        ),
        "sensor_files": lines,
        "manifest_keys": [
            *manifest,
            *manifest[::7],
            ("data/blank.txt", "old", timestamp_at(0)),
        ],
    }


def _make_cell_tables(rng: _RandomSampler) -> dict[str, list[tuple]]:
    retention_cutoff = datetime(2025, 2, 17)
    timestamps = [
        retention_cutoff + timedelta(seconds=seconds)
        for seconds in (-61, -60, -1, 0, 0.5, 30, 59, 200)
    ]
    scan_keys = [
        make_time_key(datetime(2025, 1, day, hour))
        for day, hour in [(6, 0), (27, 12), (20, 3)]
    ]
    rig_cells = [
        (
            rng.choice(["plant:rig0000", "plant:rig0001"]),
            rng.mostly(_ROW_KEYS[:4] + scan_keys, _MALFORMED_ROW_KEYS),
            rng.mostly(["INFO"], ["META"]),
            rng.mostly(["0x00010001", "0x00010002"], ["0x00010016", "note"]),
            rng.choice(_CELL_VALUES),
            rng.choice(timestamps),
        )
        for _ in range(300)
    ]
    behavior_cells = [
        (
            "site:behavior",
            str(rng.randrange(20)),
            rng.mostly(["INFO"], ["AUX", "X"], 0.1),
            *cell,
            timestamp,
        )
        for timestamp in rng.choices(timestamps, k=60)
        for cell in zip(
            ["Uid", "behavior", "Aid", "Time", "uid"], [*_make_event_fields(rng), "U1"]
        )
    ]
    update_times = [retention_cutoff + timedelta(seconds=7 * n) for n in range(-40, 40)]
    asset_cells = [
        ("plant:assets", "0", "svc", "state", rng.choice(["on", "on", None]), t)
        for t in update_times
    ]
    asset_cells += [
        ("plant:assets", key, "meta", "name", "a", datetime(2999, 1, 1))
        for key in ("7", "8")
    ]
    csv_lines = [
        "0,svc,state,on",
        "7,meta,name,b",
        "07,meta,name,a,b,",
        "7,meta,name,a",
        ",,,",
        "",
        "a;b;c;d",
    ]
    csv_lines += ["9,meta,name", '9,META, name,"x"', "8,meta,name,"]
    return {
        "cell_versions": [*rig_cells, *rig_cells[:30], *behavior_cells, *asset_cells],
        "cell_csv": [(10 * n, line) for n, line in enumerate(csv_lines)],
    }


def _make_sensor_readings(rng: _RandomSampler) -> list[tuple]:
    """Build readings for two rigs across hour and day boundaries, with gaps, spikes and flatlines."""
    rows = []
    for table, start in [
        ("plant:rig0000", timestamp_at(3500)),
        ("plant:rig0001", datetime(1969, 12, 31, 23, 58)),
    ]:
        for second in range(240):
            if second in range(150, 161) or rng.random() < 0.03:
                continue
            values = [rng.gauss(0.4, 0.01) for _ in range(16)]
            values[0] = rng.mostly(
                [values[0]], [None, float("nan"), float("inf"), 3.0], 0.1
            )
            values[1] = rng.choice([0.0, -0.0]) if 60 <= second < 140 else values[1]
            values[2] = 0.1
            values[3] = None if second % 40 < 10 + second // 120 else values[3]
            values[4] = 1e6 + values[4]
            timestamp = start + timedelta(seconds=second + rng.mostly([0], [0.25]))
            rows += [(table, timestamp, *values)] * rng.mostly([1], [2], 0.05)
    rows += [
        ("plant:rig0000", None, *[0.5] * 16),
        ("plant:rig0002", timestamp_at(0), *[None] * 16),
    ]
    return [
        *rows,
        ("plant:rig0003", timestamp_at(0), 0.5, *[None] * 15),
        ("plant:rig0000", timestamp_at(3501), *[0.45] * 16),
    ]
