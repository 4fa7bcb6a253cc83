"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np

from tests.llm.helpers import shingles


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def runs_of(words: Sequence, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Return (start, length, period) of each periodic run by comparing ``words`` to its shifts."""
    word_ids = np.unique(np.array(words, dtype=object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = word_ids[period:] == word_ids[:-period]
        starts, ends = (
            np.flatnonzero(np.diff(matches, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        is_long = ends + period - starts >= max(min_length, 2 * period)
        for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
            periods.setdefault((start, end + period - start), period)
    return sorted(((*span, q) for span, q in periods.items()), key=lambda run: run[::2])


def collapse_repeats(words: Sequence[str]) -> str:
    drop_indices = {
        i for start, size, q in runs_of(words) for i in range(start + q, start + size)
    }
    return " ".join(word for i, word in enumerate(words) if i not in drop_indices)


def build_trie_rows(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> list[tuple]:
    """Return one row per node of the conversation prefix trie.

    Each row holds the node's minimum conversation ID, its depth, its parent's minimum conversation
    ID, its conversation, child and leaf counts, the duplicate bytes in its subtree, and a digest
    of the IDs of the conversations that end at it.
    """
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [path[:-1] for path in ids_by_prefix if path]
    rows = []
    for path, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(path)] == path]
        terminal_ids = [
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(path)
        ]
        rows.append(
            (
                ids[0],
                len(path),
                ids_by_prefix[path[:-1]][0] if path else None,
                len(ids),
                parents.count(path),
                len(set(subtree) - set(parents)),
                sum(
                    (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
                    for node in subtree
                    if node
                ),
                sha256(",".join(terminal_ids)),
            )
        )
    return sorted(rows)


def linked_pairs(
    texts: Sequence[str | None], threshold_pct: int
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of pairs meeting the threshold, using a full overlap matrix."""
    shingle_sets = [shingles(text) for text in texts]
    inverted_index = defaultdict(list)
    for row, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(row)
    shared_postings = [rows for rows in inverted_index.values() if len(rows) > 1]
    matrix = np.zeros((len(shingle_sets), len(shared_postings)), dtype=np.float32)
    for column, rows in enumerate(shared_postings):
        matrix[rows, column] = 1
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    pairs = {}
    for row, overlaps in enumerate(matrix @ matrix.T):
        intersection = overlaps.astype(np.int64)
        union = sizes[row] + sizes - intersection
        for other in np.flatnonzero(
            (100 * intersection >= threshold_pct * union) & (intersection > 0)
        ).tolist():
            if row < other:
                pairs[row, other] = intersection[other] / union[other]
    return pairs


def find_connected_components(
    texts: Sequence[str | None], threshold_pct: int
) -> list[int]:
    """Label each text with the smallest index in its connected component."""
    labels = list(range(len(texts)))
    edges = linked_pairs(texts, threshold_pct)
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
