"""Joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join partition only if no downstream operator reuses the
join's partitioning. It also detects skew by compressed size, which underestimates runs of identical rows.
These joins have neither limitation.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from docviews.operators.membership import should_prefilter, split_by_keys
from docviews.operators.profile import frequent_values
from docviews.operators.sizing import (
    is_broadcastable,
    is_file_scan,
    push_down_join_keys,
)

# Maximum number of salted keys per join; any other key accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Salt buckets per shuffle partition. Smaller buckets limit the skew when several hash to the same partition.
SPLITS_PER_PARTITION = 8

# Maps each DataFrame to a lock and its salt counts by join key. Tables are reopened each cycle, so entries last one cycle.
_sketch_cache: WeakKeyDictionary[
    DataFrame, tuple[threading.Lock, dict[str, dict[int, int]]]
] = WeakKeyDictionary()


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a lookup table with few rows per key; ``how`` must be inner or a left join type.

    If either side is small, Spark broadcasts it. Otherwise a scan detects the hot keys, their rows are
    salted, and the matching lookup rows are replicated for each salt. Pass the source table of ``rows``
    as ``like`` to estimate skew from it instead, reusing one sketch for all joins on that key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(table):
        drops_unmatched = how in ("inner", "left_semi")
        return (
            push_down_join_keys(rows, table, join_keys[-1]) if drops_unmatched else rows
        ).join(table, join_keys, how)
    if is_broadcastable(rows):
        return rows.join(
            push_down_join_keys(table, rows, join_keys[-1]), join_keys, how
        )
    return salted_join(rows, table, join_keys, how, like)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``, salting any hot keys. Used by ``lookup`` when neither side can be broadcast."""
    key_hash = f"xxhash64({', '.join(join_keys)})"
    # Equal keys of different types hash differently, so their salts would not match.
    key_types_match = all(
        rows.schema[name].dataType == table.schema[name].dataType for name in join_keys
    )
    salt_counts = (
        _estimate_salt_counts(rows if like is None else like, key_hash)
        if key_types_match
        else {}
    )
    if not salt_counts:
        return rows.join(table, join_keys, how)

    hot_hashes = ", ".join(f"{h}L" for h in salt_counts)
    map_args = ", ".join(f"{h}L, {n}" for h, n in salt_counts.items())
    n_salts = f"IF({key_hash} IN ({hot_hashes}), map({map_args})[{key_hash}], 1)"
    hashable_cols = ", ".join(
        f"`{name}`"
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    # The partition id spreads even exact duplicates and, unlike a random number, is stable across task retries.
    salted = rows.selectExpr(
        "*", f"pmod(hash(spark_partition_id(), {hashable_cols}), {n_salts}) AS _salt"
    )
    replicated = table.selectExpr("*", f"explode(sequence(0, {n_salts} - 1)) AS _salt")
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def filter_links_by_keys(
    links: DataFrame, **keys_by_column: DataFrame | None
) -> DataFrame:
    """Keep the links where each named column matches an ``id`` in the given DataFrame; None skips that filter.

    When the links and keys are both plain file scans, the links are not shuffled, regardless of the number of keys.
    """
    filtered = links
    for column, keys in keys_by_column.items():
        if keys is not None:
            filter_keys = keys.selectExpr(f"id AS {column}")
            if (
                should_prefilter(filtered, filter_keys)
                and is_file_scan(links)
                and is_file_scan(keys)
            ):
                matched = split_by_keys(
                    filtered, filter_keys, partial(lookup, like=links)
                ).members
                filtered = matched.select(
                    column, *[name for name in filtered.columns if name != column]
                )
            else:
                filtered = lookup(
                    filtered, filter_keys, column, "left_semi", like=links
                )
    return filtered


def get_hot_key_hashes(rows: DataFrame, *key_cols: str) -> list[int]:
    """Return the ``xxhash64`` of each hot key. The cached sketch is shared with joins that pass ``like=rows``."""
    return list(
        _estimate_salt_counts(
            rows, f"xxhash64({', '.join(key_cols)})", 1 / MAX_HOT_KEYS
        )
    )


def _estimate_salt_counts(
    rows: DataFrame, key_hash: str, min_share: float | None = None
) -> dict[int, int]:
    """Return the number of salt buckets for each key with at least ``min_share`` of the rows, by key hash.

    The threshold defaults to half a shuffle partition. Counts are estimated from a sketch, whose
    errors affect load balancing but never correctness.
    """
    lock, cached_counts = _sketch_cache.setdefault(rows, (threading.Lock(), {}))
    with lock:
        if key_hash not in cached_counts:
            n_partitions = int(
                rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            min_share, n_buckets = (
                min_share or 1 / min(2 * n_partitions, MAX_HOT_KEYS),
                SPLITS_PER_PARTITION * n_partitions,
            )
            hot_keys = frequent_values(
                rows.selectExpr(f"{key_hash} AS key"), ["key"], min_share
            ).collect()
            cached_counts[key_hash] = {
                key.id: math.ceil(n_buckets * key.n_rows / key.total)
                for key in hot_keys
            }
        return cached_counts[key_hash]
