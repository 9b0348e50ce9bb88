"""Unions, key filters, deduplication, upserts and change detection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType

from docviews.functions.literals import quoted
from docviews.operators.membership import should_prefilter, split_by_keys
from docviews.operators.nesting import SLICE_SIZE
from docviews.operators.short_ids import decode_ids, encode_ids, get_encodable_columns
from docviews.operators.sizing import (
    is_expensive_to_shuffle,
    is_file_scan,
    push_down_join_keys,
)
from docviews.storage import checkpoint


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan. Uses Arrow to avoid SQL parsing and Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return spark.sql(
            f"SELECT inline(CAST(array() AS ARRAY<{schema.simpleString()}>)) WHERE false"
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``tag_col`` column with the name of each row's source."""
    return union_all(
        df.selectExpr(f"{quoted(name)} AS {tag_col}", "*") for name, df in dfs.items()
    )


def filter_by_keys(df: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Return the rows whose ``id`` is in ``keys.id``, or all rows if ``keys`` is None.

    No broadcast is forced, because on an initial load the keys cover the entire table. If ``df``
    may be skewed on ``id``, see ``skew.filter_links_by_keys``.
    """
    if keys is None:
        return df
    if (
        should_prefilter(df, keys.select("id"))
        and is_file_scan(df)
        and is_file_scan(keys)
    ):
        return split_by_keys(df, keys.select("id")).members.select(
            "id", *[name for name in df.columns if name != "id"]
        )
    return push_down_join_keys(df, keys, "id").join(keys, "id", "left_semi")


def latest_per_key(df: DataFrame, key_cols: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    value_cols = ", ".join(f"`{name}`" for name in df.columns if name not in key_cols)
    latest = df.groupBy(*key_cols).agg(
        F.expr(f"max_by(struct({value_cols}), {version}) AS _latest")
    )
    return latest.selectExpr(
        *[name if name in key_cols else f"_latest.`{name}`" for name in df.columns]
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    version: str | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``changes`` into ``target``, inserting or replacing entire rows by key.

    If ``changes`` may have duplicate keys, pass a ``version`` column; the row with the highest value is kept.
    Passing the changed ``keys`` avoids shuffling the target, provided both are materialized.
    """
    latest_changes = latest_per_key(changes, key_cols, version) if version else changes
    if keys is not None and should_prefilter(target, keys):
        unchanged = split_by_keys(target, keys).others
    else:
        unchanged = target.join(
            latest_changes if keys is None else keys, list(key_cols), "left_anti"
        )
    return latest_changes.selectExpr(
        *[f"`{name}`" for name in target.columns]
    ).unionByName(unchanged)


def is_distinct_expr(left: str, right: str, data_type: DataType) -> str:
    """Return SQL for a null-safe deep inequality check. NaN equals NaN, and array order matters."""
    if not _is_comparable(data_type):
        left = f"to_json(array({left}))"
        right = f"to_json(array({right}))"
    return f"NOT {left} <=> {right}"


def get_changed_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that are new or changed compared with ``existing``, matching on ``id``.

    If ``existing`` is large, SHA-256 digests are shuffled instead of full rows on both sides.
    ``df`` is then read multiple times, so it should be materialized.
    """
    row_struct = f"struct({', '.join(f'`{name}`' for name in df.columns)})"
    if not is_expensive_to_shuffle(existing):
        joined = df.join(
            existing.selectExpr("id", f"{row_struct} AS _stored"), "id", "left"
        )
        return joined.where(is_distinct_expr(row_struct, "_stored", df.schema)).drop(
            "_stored"
        )
    digest_expr = f"{_row_digest(df.schema)} AS _digest"
    id_cols = get_encodable_columns(df, ["id"])
    changed = encode_ids(df.selectExpr("id", digest_expr), *id_cols).join(
        existing.selectExpr(digest_expr), "_digest", "left_anti"
    )
    return split_by_keys(
        df, checkpoint(decode_ids(changed.select("id"), *id_cols))
    ).members


def _is_comparable(data_type: DataType) -> bool:
    """Return whether the type contains no maps or variants, which Spark can neither compare nor hash."""
    return not any(
        type_name in data_type.simpleString() for type_name in ("map<", "variant")
    )


def _row_digest(schema: StructType) -> str:
    """Return SQL for the SHA-256 of a row's JSON. Large arrays are hashed in slices to limit string sizes.

    JSON cannot represent invalid UTF-8 bytes, so a hash of the raw values is included as well.
    """
    timestamp_format = "'yyyy-MM-dd HH:mm:ss.SSSSSS'"
    json_options = f"map('timeZone', 'UTC', 'timestampFormat', {timestamp_format}, 'timestampNTZFormat', {timestamp_format})"
    hash_inputs = [
        f"xxhash64({', '.join(f'`{field.name}`' for field in schema if _is_comparable(field.dataType))})"
    ]
    for field in schema:
        value = _normalize_negative_zero(f"`{field.name}`", field.dataType)
        if isinstance(field.dataType, ArrayType):
            is_large = f"size({value}) > {SLICE_SIZE}"
            slice_starts = f"sequence(1, size({value}), {SLICE_SIZE})"
            slice_digests = f"transform({slice_starts}, at -> sha2(to_json(slice({value}, at, {SLICE_SIZE}), {json_options}), 256))"
            hash_inputs += [
                f"IF({is_large}, NULL, {value})",
                f"IF({is_large}, {slice_digests}, NULL)",
            ]
        else:
            hash_inputs.append(value)
    fields = ", ".join(f"'{index}', {value}" for index, value in enumerate(hash_inputs))
    return f"unhex(sha2(to_json(named_struct({fields}), {json_options}), 256))"


def _normalize_negative_zero(value: str, data_type: DataType) -> str:
    """Return SQL that normalizes -0.0 to the equal value 0.0 by adding zero, recursing into arrays and structs."""
    if isinstance(data_type, (FloatType, DoubleType)):
        return f"({value} + 0D)"
    if not any(
        type_name in data_type.simpleString() for type_name in ("float", "double")
    ):
        return value
    if isinstance(data_type, ArrayType):
        return f"transform({value}, _item -> {_normalize_negative_zero('_item', data_type.elementType)})"
    if isinstance(data_type, StructType):
        fields = (
            f"{quoted(f.name)}, {_normalize_negative_zero(f'{value}.`{f.name}`', f.dataType)}"
            for f in data_type
        )
        return f"IF({value} IS NULL, NULL, named_struct({', '.join(fields)}))"
    return value
