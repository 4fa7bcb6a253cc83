"""Tests for event and envelope parsing. All malformed records are synthetic."""

import json
import math
import random
import struct
from collections import Counter

from pyspark.sql import functions as F

from celltide.operators import behavior, cells, envelopes
from celltide.plans.delivery import export_sensor_files
from celltide.schemas import CHANNELS, MESSAGE_SCHEMA
from celltide.sources.dataset import Dataset
from tests.samples import (
    timestamp_at,
    encode_envelope,
    encode_event,
    make_df,
    make_messages,
    make_time_key,
    sorted_tuples,
)


def test_rowkeys_are_sequential_and_only_valid_events_become_ratings(spark):
    payloads = [
        encode_event("U0000001", "2", "D0000010", "t0"),
        encode_event("U0000001", "2", "D0000010", "t0"),
        encode_event("U0000002", "1", "D0000011"),
        encode_event("U0000002", "1", "D0000011", "t1", "x"),
        b"",
        encode_event("U0000002", "1", "D0000011", ""),
        encode_event("U0000003", "like", "D0000010", "t2"),
        encode_event("U0000003", "3.0", "D0000010", "t3"),
        encode_event("U1U2", "0", "7", "t4"),
        encode_event("u0000004", "1", "D0000010", "t5"),
    ]
    events = behavior.parse_behavior(
        make_df(spark, make_messages(payloads), MESSAGE_SCHEMA)
    )
    keyed_df = behavior.with_sequential_rowkey(events)
    assert sorted_tuples(keyed_df, "msg_offset", "rowkey") == list(
        zip([0, 1, 5, 6, 7, 8, 9], "0123456")
    )
    assert sorted_tuples(
        behavior.to_ratings(keyed_df), "rowkey", "user_id", "item_id", "rating"
    ) == [
        ("0", 1, 10, 2),
        ("1", 1, 10, 2),
        ("2", 2, 11, 1),
        ("5", 12, 7, 0),
    ]


def test_rowkeys_follow_offset_order_across_blocks_and_partitions(spark):
    rng = random.Random(1)
    positions = sorted({(rng.randrange(3), rng.randrange(400_000)) for _ in range(300)})
    rows = [
        ("t", partition, offset, timestamp_at(0), encode_event(*"abcd"))
        for partition, offset in positions
    ]
    events = behavior.parse_behavior(
        make_df(spark, rows, MESSAGE_SCHEMA).repartition(5)
    )
    keyed_df = behavior.with_sequential_rowkey(events, base=10**17)
    expected = [
        (*position, str(10**17 + index)) for index, position in enumerate(positions)
    ]
    assert sorted_tuples(keyed_df, "partition_no", "msg_offset", "rowkey") == expected


def test_next_rowkey_base_follows_max_numeric_key(spark):
    keys = ["9", "0100", "99", "x500", "-700", "9" * 19, "800 ", "٩٩٩", ""]
    keys_df = make_df(spark, [(key,) for key in keys], "rowkey STRING")
    assert behavior.get_next_rowkey_base(keys_df) == 101
    assert behavior.get_next_rowkey_base(keys_df.filter("rowkey = ''")) == 0


def test_scanned_row_keeps_last_value_per_qualifier(spark):
    def encode_cells(*pairs):
        return "\n".join(
            json.dumps({"qualifier": name, "value": value}) for name, value in pairs
        )

    all_cells = [
        ("Aid", "D0000010"),
        ("Uid", "U0000001"),
        ("behavior", "2"),
        ("behavior", "3"),
    ]
    rows = [
        ("whole", encode_cells(*all_cells)),
        ("no item", encode_cells(*all_cells[1:])),
        ("nulled", encode_cells(*all_cells, ("Uid", None))),
        ("cut", encode_cells(*all_cells)[:-1]),
        ("split", encode_cells(*all_cells).replace('", "value', '"\n"value', 1)),
    ]
    validated_df = behavior.validate_ratings(
        behavior.parse_scanned_events(make_df(spark, rows, "behavior_scan"))
    )
    assert sorted_tuples(validated_df, "rowkey", "rating", "reason") == [
        ("cut", None, "not_json"),
        ("no item", 3, "missing_cell"),
        ("nulled", 3, "missing_cell"),
        ("split", None, "not_json"),
        ("whole", 3, None),
    ]


def test_invalid_message_is_rejected_with_first_validation_error(spark):
    tags = '"filename": "f", "tablename": "t"'
    cases = [
        (None, "no_payload"),
        (b"", "no_payload"),
        (b'{"data": "\xc3("}', "bad_encoding"),
        (b" ", "not_json"),
        (b"[1]", "not_json"),
        (encode_envelope("k", {}) + b"}", "not_json"),
        (f'{{"data": {{"k": {{"a:b": NaN}}}}, {tags}}}'.encode(), "not_json"),
        (b'{"data": 5, "filename": "f", "Tablename": "t"}', "missing_field"),
        (f'{{"data": null, {tags}}}'.encode(), "missing_field"),
        (f'{{"data": {{}}, {tags}}}'.encode(), "row_count"),
        (f'{{"data": "{{\\"k\\": {{}}}}", {tags}}}'.encode(), "row_count"),
        (f'{{"data": {{"k": 1, "l": {{}}}}, {tags}}}'.encode(), "row_count"),
        (f'{{"data": {{"k": "{{}}"}}, {tags}}}'.encode(), "bad_cells"),
        (f'{{"data": {{"k": null}}, {tags}}}'.encode(), "bad_cells"),
        (encode_envelope("k", {"a:b": "1", "INFO": "1"}), "bad_cells"),
        (encode_envelope("k", {"a:b:": "1"}), "bad_cells"),
        (encode_envelope("", {}), None),
        (encode_envelope("k", {":": None, "a:b": [1]}, "", ""), None),
    ]
    messages = make_df(
        spark, make_messages([payload for payload, _ in cases]), MESSAGE_SCHEMA
    )
    validated_rows = sorted_tuples(
        envelopes.validate_envelopes(messages), "msg_offset", "payload", "reason"
    )
    assert [row[1:] for row in validated_rows] == [
        (reason and payload, reason) for payload, reason in cases
    ]
    valid_df = envelopes.parse_envelopes(messages)
    assert sorted_tuples(valid_df, "msg_offset", "cell_count") == [(16, 0), (17, 2)]


def test_cell_values_are_preserved_verbatim(spark):
    cells_json = '{"f:a": 0.50, "f:b":1e5, "f:c": -0, "f:d": " 0.50", "f:e": null,'
    cells_json += ' "f:f": "\\"x\\": 1"}'
    payload = (
        f'{{"data": {{"k": {cells_json}}}, "filename": "f", "tablename": "t"}}'.encode()
    )
    flattened_df = envelopes.flatten_envelopes(
        envelopes.parse_envelopes(
            make_df(spark, make_messages([payload]), MESSAGE_SCHEMA)
        )
    )
    values = ["0.50", "1e5", "-0", " 0.50", None, '"x": 1']
    assert sorted_tuples(flattened_df, "family", "qualifier", "cell_value") == list(
        zip("f" * 6, "abcdef", values)
    )


def test_tagging_overwrites_existing_tags_and_preserves_data(spark):
    data = {"z": {"f:filename": 'a"b'}, "a": "offline"}
    lines = [
        json.dumps({"data": data}),
        json.dumps({"filename": None, "data": data, "tablename": "x"}),
    ]
    rows = [('ü "1".txt', n, "ns:t", f"\t{line}\xa0") for n, line in enumerate(lines)]
    tagged_df = envelopes.tag_envelopes(
        envelopes.validate_file_lines(make_df(spark, rows, "sensor_files"))
    )
    for rowkey, count, line in sorted_tuples(
        tagged_df, "rowkey", "rowkey_count", "line"
    ):
        assert (rowkey, count) == ("z", 2)
        assert json.loads(line) == {
            "data": data,
            "filename": 'ü "1".txt',
            "tablename": "ns:t",
        }
        assert line.count('"tablename"') == 1


def test_retagging_preserves_numeric_literals(spark):
    data = '{"k":{"f:a":0.50,"f:b":[1e400,-0],"f:c":"{\\"x\\":1.0}"}}'
    line = f'{{"shift": 2, "filename": "old", "data": {data}}}'
    tagged_df = envelopes.tag_envelopes(
        make_df(spark, [("f", 1, "t", line)], "sensor_files")
    )
    assert sorted_tuples(tagged_df, "line") == [
        (f'{{"data":{data},"filename":"f","tablename":"t"}}',)
    ]


def test_readings_round_trip_through_envelopes_and_cells(spark):
    rng = random.Random(2)
    edge_cases = [
        None,
        float("nan"),
        float("inf"),
        -0.0,
        5e-324,
        1.7976931348623157e308,
    ]

    def random_value():
        return rng.choice(
            [*edge_cases, struct.unpack("d", rng.randbytes(8))[0], rng.random()]
        )

    readings = [
        ("plant:rig1", timestamp_at(3599.5 + n), *(random_value() for _ in CHANNELS))
        for n in range(40)
    ]
    lines = envelopes.to_envelopes(
        make_df(spark, [*readings, ("t", None, *[1.0] * 16)], "sensor_readings")
    )
    tagged_df = envelopes.tag_envelopes(lines.withColumn("filename", F.lit("f")))
    parsed_df = envelopes.parse_envelopes(
        tagged_df.selectExpr("binary(line) AS payload", "ts AS written_at")
    )
    pivoted_df = cells.pivot_sensor_readings(
        envelopes.flatten_envelopes(parsed_df)
    ).drop("rowkey")

    def expected_repr(value):
        return repr(value if value is not None and abs(value) < float("inf") else None)

    expected = [
        (t, ts.replace(microsecond=0), *map(expected_repr, values))
        for t, ts, *values in readings
    ]
    assert [
        (t, ts, *map(repr, values)) for t, ts, *values in sorted_tuples(pivoted_df)
    ] == expected


def test_exported_files_contain_all_timestamped_readings(spark, awkward_dataset):
    expected = Counter()
    for table, ts, *values in (
        Dataset(spark, awkward_dataset).table("sensor_readings").collect()
    ):
        values_by_cell = {
            f"INFO:0x000100{n:02d}": value for n, value in enumerate(values, 1)
        }
        finite_cells = tuple(
            (name, v)
            for name, v in values_by_cell.items()
            if v is not None and math.isfinite(v)
        )
        if ts:
            filename = f"data/{table.replace(':', '_')}_{ts.date()}.txt"
            expected[filename, make_time_key(ts), len(finite_cells), finite_cells] += 1
    actual = Counter()
    for filename, rowkey, count, line in sorted_tuples(
        export_sensor_files(spark, awkward_dataset)
    ):
        cells_by_name = json.loads(line)["data"][rowkey]
        assert all(isinstance(text, str) for text in cells_by_name.values())
        parsed_cells = tuple(
            (cell, float(text)) for cell, text in cells_by_name.items()
        )
        actual[filename, rowkey, count, parsed_cells] += 1
    assert actual == expected
