"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from contextlib import closing

import pytest

from celltide.llm.ordered_digests import compute_ordered_digests
from celltide.llm.prefix_trie import build_trie
from celltide.llm.spilling_queue import SpillingQueue
from celltide.operators import shaping
from celltide.runtime import create_small_dataframe, temporary_settings
from tests.llm.brute_force import sha256, build_trie_rows

REPORT_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_bytes ends_sha256".split()


def make_turns_df(spark, rows):
    ddl = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, depth STRING, content STRING"
    return create_small_dataframe(
        spark, [(*row, "extra", "extra") for row in rows], ddl
    )


def collect_report_rows(trie) -> list[tuple]:
    return sorted(
        map(tuple, trie.with_ending_digests().select(*REPORT_COLUMNS).collect())
    )


def test_queue_spills_preserves_order_and_cleans_up_files(tmp_path):
    rng, expected_by_key = random.Random(0), {}
    with closing(SpillingQueue(tmp_path.as_uri(), capacity=1500)) as queue:
        for key in range(2000):
            dequeued = [list(values) for values in queue.take(key.to_bytes(4))]
            assert sorted(dequeued) == sorted(expected_by_key.get(key, []))
            for future_key in rng.choices(range(key + 1, 2100), k=5):
                queue.push(future_key.to_bytes(4), (key, future_key))
                expected_by_key.setdefault(future_key, []).append([key, future_key])
        assert len(list(tmp_path.iterdir())) > 2
    assert not list(tmp_path.iterdir())


def test_queue_merges_spill_files_and_deletes_consumed_files(tmp_path):
    keys = random.Random(2).choices(range(500), k=3000)
    peak_file_count = 0
    with closing(SpillingQueue(tmp_path.as_uri(), capacity=10, fan_in=4)) as queue:
        for index, key in enumerate(keys):
            queue.push(key.to_bytes(4), (index,))
            peak_file_count = max(peak_file_count, len(list(tmp_path.iterdir())))
        dequeued = [
            (index, key)
            for key in range(500)
            for (index,) in queue.take(key.to_bytes(4))
        ]
        assert not list(tmp_path.iterdir())
    assert sorted(dequeued) == list(enumerate(keys))
    assert peak_file_count <= 12


@pytest.mark.parametrize(
    ("shard_conversations", "queue_entries"), [(None, 1000), (1, 4), (500, 4)]
)
def test_totals_do_not_depend_on_shards_or_spills(
    spark, shard_conversations, queue_entries
):
    rng = random.Random(1)
    prompt = [("system", "Be brief.")]
    messages = [
        (role, text) for role in ("user", "helper") for text in ("Hi", "Grüß dich")
    ]
    conversations = {
        conv_id: prompt * (conv_id % 4 > 0) + rng.choices(messages, k=rng.randint(1, 5))
        for conv_id in range(-20, 280)
    }
    conversations |= {900: messages * 100, 901: messages * 90 + prompt}
    rows = [
        (conv_id, 2 * i, *turn)
        for conv_id in conversations
        for i, turn in enumerate(conversations[conv_id])
    ]
    rng.shuffle(rows)
    trie = build_trie(
        make_turns_df(spark, rows), None, shard_conversations, queue_entries
    )
    assert collect_report_rows(trie) == build_trie_rows(conversations)


def test_handles_shared_prompt_and_duplicates_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(shaping, "MAX_BROADCAST_BYTES", -1)
    conversations = {
        conv_id: [
            ("system", "Be brief."),
            ("user", f"Question {conv_id % 3 and conv_id % 700}"),
        ]
        for conv_id in range(3000)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id in conversations
        for i, turn in enumerate(conversations[conv_id])
    ]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_report_rows(
            build_trie(make_turns_df(spark, rows))
        ) == build_trie_rows(conversations)


def test_handles_edge_case_rows(spark):
    long_text = "é" * 500_000
    rows = [
        *(
            (1, None, None, None),
            (1, 0, "user", long_text),
            (2, -5, "", ""),
            (2, 7, "user", long_text),
        ),
        *((3, 0, "a", "bc"), (4, 0, "ab", "c"), (5, 1, "a", "bc"), (5, 1, "a", "bc")),
        (None, 0, "user", "nobody's"),
    ]
    conversations = {
        **dict.fromkeys((1, 2), [("", ""), ("user", long_text)]),
        **{3: [("a", "bc")], 4: [("ab", "c")], 5: [("a", "bc")] * 2, 0: [], 10: []},
    }
    conv_ids_df = create_small_dataframe(
        spark, [(0,), (10,), (10,), (3,), (None,)], "conv_id INT"
    )
    assert collect_report_rows(
        build_trie(make_turns_df(spark, rows), conv_ids_df)
    ) == build_trie_rows(conversations)
    assert collect_report_rows(build_trie(make_turns_df(spark, []))) == []


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 3, "user", "b"),
        (2, 3, "user", "a"),
    ]
    assert [
        row[:4] for row in collect_report_rows(build_trie(make_turns_df(spark, rows)))
    ] == [(1, 0, None, 2), (1, 1, 1, 2), (1, 2, 1, 2)]


def test_large_group_is_hashed_in_numeric_order(spark):
    df = spark.range(-30_000, 30_000).selectExpr("id % 7 = 0 AS key", "id")
    expected = {
        key: sha256(
            ",".join(str(n) for n in range(-30_000, 30_000) if (n % 7 == 0) == key)
        )
        for key in (False, True)
    }
    assert dict(compute_ordered_digests(df, "key", "id").collect()) == expected
