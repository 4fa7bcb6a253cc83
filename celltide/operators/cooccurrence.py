"""Exact item-to-item co-occurrence: for each item, the top-k items by number of shared users.

A self-join on the user would shuffle one row per item pair per user. That is quadratic in a
user's item count, so shared accounts would cause severe skew. Three techniques avoid this:

* The highest-degree users are encoded in a bitmask on each item. Their contribution to a pair is
  the popcount of the two masks' intersection, so their item pairs are never enumerated.
* The other users' item lists are shuffled as arrays to the task that owns an item. That task
  counts the item's co-occurrences in memory and emits only the top k.
* An item with too many users for one task is salted across several tasks, and the partial counts
  are summed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.vectors import top_k_per_row, combine_chunks
from celltide.operators.ordering import top_k_per_group
from celltide.operators.shaping import salted_join
from celltide.runtime import materialize, get_task_count

# Up to MASK_BITS users with more items than this are encoded in the bitmask, highest degree first.
# Any remaining long item lists are split into chunks of about this size.
LONG_LIST_THRESHOLD = 2000
MASK_BITS = 16

COUNTS_PER_TASK = 4_000_000

_PARTIAL_COUNTS_SCHEMA = (
    "item_id BIGINT, other_item_id BIGINT, listed BIGINT, masked BIGINT"
)


def find_cooccurring_items(
    pairs: DataFrame,
    k: int = 10,
    max_list_size: int = LONG_LIST_THRESHOLD,
    counts_per_task: int = COUNTS_PER_TASK,
) -> DataFrame:
    """Return each item's top ``k`` items by ``shared_users``, given distinct user-item ``pairs``.

    Ties are broken by the lower ``other_item_id``. ``cosine`` is the cosine similarity of the two
    items' user sets.
    """
    pairs = materialize(pairs)
    degrees = materialize(pairs.groupBy("user_id").agg(F.expr("count(*) AS degree")))
    heavy_users = degrees.filter(f"degree > {max_list_size}").orderBy(
        F.desc("degree"), "user_id"
    )
    masked_ids = [f"{row.user_id}L" for row in heavy_users.take(MASK_BITS)]
    bit_sql = (
        f"array_position(array({', '.join(masked_ids)}), user_id)"
        if masked_ids
        else "0"
    )
    edges = salted_join(pairs, degrees, ["user_id"], ["item_id"])
    edges = edges.selectExpr("*", f"int({bit_sql}) AS bit")
    items = materialize(
        edges.groupBy("item_id").agg(
            F.expr("count(*) AS audience"),
            F.expr("bit_or(IF(bit > 0, shiftleft(1L, bit - 1), 0L)) AS mask"),
            F.expr("sum(IF(bit > 0, 0, degree)) AS work"),
        )
    )
    counts = _count_from_lists(
        edges.filter("bit = 0"), items, k, max_list_size, counts_per_task
    )
    if masked_ids:
        counts = counts.unionByName(_find_candidates_by_mask(items, len(masked_ids), k))
    totals = counts.groupBy("item_id", "other_item_id").agg(
        F.expr("sum(listed) + max(masked) AS shared_users")
    )
    top_pairs = top_k_per_group(
        totals, ["item_id"], [F.desc("shared_users"), "other_item_id"], k
    )
    other_items = items.selectExpr(
        "item_id AS other_item_id", "audience AS other_audience"
    )
    return (
        top_pairs.join(items, "item_id")
        .join(other_items, "other_item_id")
        .selectExpr(
            "item_id",
            "place",
            "other_item_id",
            "shared_users",
            "shared_users / sqrt(double(audience) * other_audience) AS cosine",
        )
    )


def _count_from_lists(
    edges: DataFrame, items: DataFrame, k: int, max_list_size: int, counts_per_task: int
) -> DataFrame:
    num_tasks = get_task_count(edges.sparkSession)
    total_work = items.selectExpr("coalesce(sum(work), 0)").first()[0]
    num_buckets = max(num_tasks, math.ceil(total_work / counts_per_task))
    num_salts = f"ceil(2 * work / {counts_per_task})"
    bucketed = salted_join(edges, items, ["item_id"], ["user_id"]).selectExpr(
        "user_id",
        "item_id",
        "mask",
        f"{num_salts} > 1 AS is_shared",
        f"int(pmod(xxhash64(item_id, pmod(xxhash64(user_id), {num_salts})), {num_buckets})) AS owner",
        f"ceil(degree / {max_list_size}) AS pieces",
        "pmod(xxhash64(item_id), pieces) AS piece",
    )
    anchors = bucketed.groupBy("user_id", "pieces", "owner").agg(
        F.expr("collect_list(struct(item_id, mask, is_shared)) AS anchors")
    )
    partners = bucketed.groupBy("user_id", "piece").agg(
        F.expr("collect_list(struct(item_id, mask)) AS partners")
    )

    def count_bucket(lists: pa.Table) -> pa.Table:
        return _count_cooccurrences(
            combine_chunks(lists["anchors"]), combine_chunks(lists["partners"]), k
        )

    # Join per chunk to spread every high-degree user, masked or not, across many tasks.
    anchors = anchors.withColumn("piece", F.expr("explode(sequence(0L, pieces - 1))"))
    lists = anchors.join(partners, ["user_id", "piece"]).select(
        "owner", "anchors", "partners"
    )
    by_bucket = lists.repartitionById(num_tasks, "owner").groupBy("owner")
    return by_bucket.applyInArrow(count_bucket, _PARTIAL_COUNTS_SCHEMA)


def _count_cooccurrences(
    anchors: pa.ListArray, partners: pa.ListArray, k: int
) -> pa.Table:
    """Count anchor-partner co-occurrences, keeping only the top ``k`` for unsalted anchors."""

    def get_field(lists: pa.ListArray, name: str) -> np.ndarray:
        return lists.flatten().field(name).to_numpy(zero_copy_only=False)

    def factorize_ids(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
        return np.unique(
            get_field(lists, "item_id"), return_index=True, return_inverse=True
        )

    anchor_ids, anchor_idx, anchor_codes = factorize_ids(anchors)
    partner_ids, partner_idx, partner_codes = factorize_ids(partners)
    list_sizes = partners.value_lengths().to_numpy().astype(np.int64)
    anchors_per_list = anchors.value_lengths().to_numpy()
    sizes = np.repeat(list_sizes, anchors_per_list)
    starts = np.repeat(np.cumsum(list_sizes) - list_sizes, anchors_per_list)
    gather_idx = np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )
    pair_codes = (
        np.repeat(anchor_codes, sizes) * len(partner_ids) + partner_codes[gather_idx]
    )
    pair_codes, list_counts = np.unique(pair_codes, return_counts=True)
    anchor, partner = np.divmod(pair_codes, len(partner_ids))

    overlap = (
        get_field(anchors, "mask")[anchor_idx][anchor]
        & get_field(partners, "mask")[partner_idx][partner]
    )
    mask_counts = np.bitwise_count(overlap).astype(np.int64)
    is_other_item = anchor_ids[anchor] != partner_ids[partner]
    is_salted = get_field(anchors, "is_shared")[anchor_idx][anchor]
    unsalted = np.flatnonzero(is_other_item & ~is_salted)
    top_k = unsalted[
        top_k_per_row(
            anchor[unsalted],
            partner[unsalted],
            (list_counts + mask_counts)[unsalted],
            k,
        )
    ]
    keep = np.concatenate([top_k, np.flatnonzero(is_other_item & is_salted)])
    columns = [
        anchor_ids[anchor[keep]],
        partner_ids[partner[keep]],
        list_counts[keep],
        mask_counts[keep],
    ]
    return pa.table(columns, names=["item_id", "other_item_id", "listed", "masked"])


def _find_candidates_by_mask(items: DataFrame, num_bits: int, k: int) -> DataFrame:
    """Return the candidates that could reach an item's top ``k`` through masked users alone.

    Candidates depend only on the item's mask, and among items with the same mask only the lowest
    ids can qualify. That leaves at most ``k + 1`` items for each of ``2 ** num_bits`` masks,
    regardless of the total item count, so the candidates are computed on the driver.
    """
    masked_items = items.filter("mask != 0").select("item_id", "mask")
    lowest_ids = (
        top_k_per_group(masked_items, ["mask"], ["item_id"], k + 1)
        .toArrow()
        .sort_by("item_id")
    )
    ids, masks, ranks = (
        lowest_ids[name].to_numpy() for name in ("item_id", "mask", "place")
    )
    # Sort keys rank by the number of shared bits, then by id. Larger keys mean more bits, lower id.
    keys = np.full((2**num_bits, k + 1), -(num_bits + 1) * len(ids))
    keys[masks, ranks - 1] = np.arange(len(ids))[::-1]
    unique_masks = np.unique(masks)
    shared_bits, reverse_idx = np.divmod(
        _top_keys_per_mask(keys, len(ids))[unique_masks], len(ids)
    )
    rows, columns = np.nonzero(shared_bits > 0)
    candidate_data = {
        "mask": unique_masks[rows],
        "other_item_id": ids[::-1][reverse_idx[rows, columns]],
        "masked": shared_bits[rows, columns],
    }
    candidates = F.broadcast(
        items.sparkSession.createDataFrame(pa.table(candidate_data))
    )
    pairs = masked_items.join(candidates, "mask").filter("other_item_id != item_id")
    return pairs.selectExpr("item_id", "other_item_id", "0L AS listed", "masked")


def _top_keys_per_mask(keys: np.ndarray, bit_weight: int) -> np.ndarray:
    """Return each mask's top sort keys across all items, given the keys of its own items.

    Uses dynamic programming over the bits, which avoids comparing masks pairwise. For each bit,
    the lists of two masks that differ only in that bit are merged twice: once unchanged, and once
    with ``bit_weight`` added to the keys of items that have the bit set.
    """
    width = keys.shape[1]
    for bit in range(len(keys).bit_length() - 1):
        bit_unset, bit_set = np.moveaxis(keys.reshape(-1, 2, 2**bit, width), 1, 0)
        merged = [
            np.concatenate([bit_unset, bit_set + boost], axis=-1)
            for boost in (0, bit_weight)
        ]
        keys = np.sort(np.stack(merged, axis=1))[..., width:].reshape(-1, width)
    return keys
