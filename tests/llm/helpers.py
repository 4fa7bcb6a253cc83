"""Test data builders and brute-force reference helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa

from celltide.runtime import create_small_dataframe

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "size",
    "score",
    "label",
    "blob",
    "spans",
    "component",
    "item",
    "margin",
    "words",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Twice told",
    "Twice told",
    "ß 漢字 🙂 \x00 ▁x",
    "long " * 40_000,
]


def make_documents_df(spark, texts, ids=None):
    """Build a documents DataFrame with null ``lang`` and ``source``, plus conflicting columns."""
    rows = [
        (
            doc_id,
            text,
            None,
            None,
            len(text or ""),
            *["extra"] * len(CONFLICTING_COLUMNS),
        )
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    extra_ddl = ", ".join(f"{name} STRING" for name in CONFLICTING_COLUMNS)
    ddl = f"doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, {extra_ddl}"
    return create_small_dataframe(spark, rows, ddl)


def make_pages_df(spark, rows):
    ddl = "page_id BIGINT, url STRING, html STRING, text STRING, digest STRING"
    return create_small_dataframe(
        spark, [(*row, "extra", "extra") for row in rows], ddl
    )


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(50_000)}" for _ in range(count)]


def shingles(text: str | None, lower: bool = True) -> set[tuple]:
    data = (text or "").encode()
    words = re.findall(rb"[^\x20\x09-\x0D]+", data.lower() if lower else data)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(str(Path(data_dir) / f"{name}.parquet")).create_view(name)
        return conn.sql(sql).to_arrow_table()


def make_templated_texts(count: int) -> list[str]:
    """Generate texts from a 120-word template whose 12 fields each take one of three values."""
    rng = random.Random(count)
    words = random_words(7, 120)
    texts = []
    for _ in range(count):
        for field_index in range(5, 120, 10):
            words[field_index] = f"f{field_index}-{rng.randrange(3)}"
        texts.append(" ".join(words))
    return texts


def make_near_duplicate_texts(
    seed: int, num_clusters: int, max_cluster_size: int
) -> list[str]:
    """Generate clusters of near-duplicates by replacing, removing or appending words.

    Many pairs fall close to commonly used similarity thresholds.
    """
    rng, texts = random.Random(seed), []
    boilerplate = random_words(seed - 1, 60)
    for cluster_id in range(num_clusters):
        words = random_words(seed + cluster_id, rng.choice([6, 30, 90, 200]))
        for _ in range(rng.randint(1, max_cluster_size)):
            variant = words[: len(words) - rng.randint(0, len(words) // 6)]
            for _ in range(rng.randint(0, len(words) // 40)):
                variant[rng.randrange(len(variant))] = f"x{rng.randrange(3)}"
            texts.append(" ".join(variant + boilerplate * (cluster_id % 3 == 0)))
            words = variant if rng.random() < 0.2 and len(variant) > 5 else words
    rng.shuffle(texts)
    return texts
