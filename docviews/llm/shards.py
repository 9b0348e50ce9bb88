"""Sharded array tables, with one bounded shard per row, and the record shuffle between shards.

A shard table has a ``shard`` column, scalar columns, and columns of type ``PACKED_ARRAYS_TYPE``. Each shard
emits one record per distinct key, regardless of the key's frequency, which prevents hot keys. Records with
the same destination are batched into one row, a slice of a shared buffer with no per-row Python overhead.
A shuffle therefore costs at most one regular row per record, regardless of the number of shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docviews.llm.arrays import sizes_to_offsets
from docviews.llm.texts import flatten_to_bytes
from docviews.operators.rows import union_all
from docviews.storage import stage

PACKED_ARRAYS_TYPE = "ARRAY<BINARY>"

# Either one shard row with its arrays unpacked, or record fields along with their destination ``shard``.
Columns = dict[str, Any]


class ShuffleChannel(NamedTuple):
    """Records of a single structured dtype to be shuffled, as ``(shard, records)`` rows."""

    rows: DataFrame
    layout: np.dtype


def send(
    shards: DataFrame, emit_records: Callable[[Columns], Columns], layout: np.dtype
) -> ShuffleChannel:
    """Apply ``emit_records`` to each shard and batch the resulting records by destination shard."""

    def batch_by_destination(shard: Columns) -> Columns:
        fields = emit_records(shard)
        destinations = pa.array(fields["shard"], pa.int64()).dictionary_encode()
        dest_indices = destinations.indices.to_numpy().astype(
            np.min_scalar_type(len(destinations.dictionary))
        )
        records = to_record_array(
            fields, layout, np.argsort(dest_indices, kind="stable")
        )
        buffers = [
            None,
            pa.py_buffer(layout.itemsize * sizes_to_offsets(np.bincount(dest_indices))),
            pa.py_buffer(records),
        ]
        payloads = pa.Array.from_buffers(
            pa.large_binary(), len(destinations.dictionary), buffers
        )
        return {"shard": destinations.dictionary, "records": payloads.cast(pa.binary())}

    return ShuffleChannel(
        map_shards(shards, batch_by_destination, "shard BIGINT, records BINARY"), layout
    )


def receive(
    channels: Sequence[ShuffleChannel],
    handler: Callable[..., Columns],
    schema_ddl: str,
    shards: DataFrame | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Build each shard by calling ``handler`` with its previous state and each channel's unordered records.

    Columns omitted by ``handler`` keep their previous values. Without ``n_partitions``, the session's partitioning applies.
    """
    schema_ddl = f"shard BIGINT, {schema_ddl}"
    layouts = [channel.layout for channel in channels]
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def update_shard(previous, received):
        payloads = [received["records"]]
        if len(layouts) > 1:
            payloads = (
                received["records"].filter(pc.equal(received["channel"], i))
                for i in range(len(layouts))
            )
        records = [
            flatten_to_bytes(payload.combine_chunks())[0].view(layout)
            for payload, layout in zip(payloads, layouts)
        ]
        updates = handler(_unpack_row(previous), *records)
        packed = {
            name: list(map(pack, updates[name]))
            for name in updates
            if _is_packed_array_field(schema.field(name))
        }
        return pa.Table.from_pylist(
            [previous.to_pylist()[0] | updates | packed], schema
        )

    def init_shard(received):
        return update_shard(received.select(["shard"]).slice(0, 1), received)

    def group_by_shard(df: DataFrame):
        return (df.repartition(n_partitions, "shard") if n_partitions else df).groupBy(
            "shard"
        )

    messages = union_all(
        channel.rows.withColumn("channel", F.lit(i))
        for i, channel in enumerate(channels)
    )
    if shards is None:
        return group_by_shard(messages).applyInArrow(init_shard, schema_ddl)
    return (
        group_by_shard(shards)
        .cogroup(group_by_shard(messages))
        .applyInArrow(update_shard, schema_ddl)
    )


def map_shards(
    shards: DataFrame, func: Callable[[Columns], Columns], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each unpacked shard and return its output as regular rows."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(_unpack_row(batch.slice(i, 1))))
            for batch in batches
            for i in range(len(batch))
        )

    return shards.mapInArrow(map_batches, schema_ddl)


def to_record_array(fields: Columns, layout: np.dtype, order: np.ndarray) -> np.ndarray:
    """Combine ``fields`` into a structured array, with records in the given order."""
    records = np.empty(len(order), layout)
    for name in layout.names:
        records[name] = fields[name][order]
    return records


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition unsigned 64-bit hashes into ``n_shards`` equal-width ranges."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).view(
        np.int64
    )


def stage_wide_rows(df: DataFrame) -> DataFrame:
    """Stage multi-megabyte rows. By default, Parquet would buffer 100 rows before checking their size."""
    options = {
        "parquet.page.size.row.check.min": 1,
        "parquet.block.size": 16 << 20,
        "compression": "none",
    }
    return stage(df, options=options | {"parquet.enable.dictionary": False})


def sum_columns(df: DataFrame, *columns: str) -> Row:
    """Return the sum of each given column, or 0 if there are no rows."""
    return df.selectExpr(
        *[f"coalesce(sum({name}), 0) AS {name}" for name in columns]
    ).first()


def pack(values: np.ndarray) -> bytes:
    """Serialise an array to compressed bytes.

    Unsigned values (hashes) are stored whole so that the compressor can match duplicates. Other numbers are
    split into byte planes, and the leading all-zero planes of non-negative integers are dropped.
    """
    planes = _split_into_planes(np.ascontiguousarray(values))
    if values.dtype.kind == "i" and values.min(initial=0) >= 0:
        planes = planes[: int(values.max(initial=0)).bit_length() // 8 + 1]
    return (
        values.dtype.char.encode()
        + bytes([len(planes)])
        + zstandard.compress(planes.copy(), 1)
    )


def unpack(packed: bytes) -> np.ndarray:
    """Deserialise an array written by ``pack``."""
    dtype = np.dtype(chr(packed[0]))
    stored_planes = np.frombuffer(
        zstandard.decompress(packed[2:]), _plane_dtype(dtype)
    ).reshape(packed[1], -1)
    values = np.zeros(len(stored_planes[0]), dtype)
    for plane, content in zip(_split_into_planes(values), stored_planes):
        plane[:] = content
    return values


def _unpack_row(row: pa.Table | pa.RecordBatch) -> Columns:
    values = row.to_pylist()[0]
    return values | {
        field.name: list(map(unpack, values[field.name]))
        for field in row.schema
        if _is_packed_array_field(field)
    }


def _is_packed_array_field(field: pa.Field) -> bool:
    return pa.types.is_list(field.type) and field.type.value_type in (
        pa.binary(),
        pa.large_binary(),
    )


def _plane_dtype(dtype: np.dtype) -> np.dtype:
    return dtype if dtype.kind == "u" else np.dtype(np.uint8)


def _split_into_planes(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, 1).view(_plane_dtype(values.dtype)).T
