"""Parquet file layout for keyed rows, optimized for data skipping on lookups."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.operators.rows import union_all
from docviews.operators.short_ids import (
    decode_ids,
    encode_ids,
    get_encodable_columns,
    decode_id_expr,
)
from docviews.operators.sizing import (
    fits_in_tasks,
    is_file_scan,
    get_advisory_partition_bytes,
)
from docviews.storage import ZSTD_WRITE_OPTIONS

# Compressed files expand many times over, so a single task sorts at most this fraction of the advisory partition size.
SINGLE_FILE_FRACTION = 1 / 16

# Maximum number of scans over already range-partitioned files. Only adjacent files that share a scan can get mixed.
MAX_SCANS = 64

# A range-partitioned file is rewritten by a single task if it is at most this many times the advisory partition size.
MAX_FILE_TASKS = 4


@dataclass(frozen=True)
class FileLayout:
    """Range-partitions files by ``order``, with a Bloom filter per row group on the lookup column, ``sought``.

    Min/max statistics narrow a lookup of a few values to one page each. When many values span the whole
    range, the Bloom filters still skip the row groups that contain none of them.
    """

    order: Sequence[str]
    sought: str
    row_group_bytes: int = 16 << 20
    page_rows: int = 1024

    def arrange(self, df: DataFrame, in_ranges: bool = True) -> DataFrame:
        """Return ``df`` with one partition per output file. Range partitioning samples it, so it should be cheap.

        With ``in_ranges=False`` there is no shuffle. File ranges then overlap, and only Bloom filters can skip data.
        The shuffle is also avoided if the input files are already range-partitioned by a single string key.
        """
        if fits_in_tasks(df, SINGLE_FILE_FRACTION):
            return df.coalesce(1)
        if not in_ranges:
            return df
        string_cols = get_encodable_columns(df, self.order)
        if string_cols == list(self.order) == [self.sought] and (
            files := _get_range_ordered_files(df, self.sought)
        ):
            file_name = df.metadataColumn("_metadata")["file_name"]
            batches = batched(files, math.ceil(len(files) / MAX_SCANS))
            return union_all(
                df.filter(file_name.isin(*batch)).coalesce(len(batch))
                for batch in batches
            )
        range_cols = [
            F.expr(decode_id_expr(f"`{name}`")) if name in string_cols else name
            for name in self.order
        ]
        return decode_ids(
            encode_ids(df, *string_cols).repartitionByRange(*range_cols), *string_cols
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write the output of ``arrange`` to a new directory, without a ``_SUCCESS`` marker."""
        options = {
            **ZSTD_WRITE_OPTIONS,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.bloom.filter.adaptive.enabled": True,
            f"parquet.bloom.filter.enabled#{self.sought}": True,
            f"parquet.bloom.filter.candidates.number#{self.sought}": 10,
        }
        df.sortWithinPartitions(*self.order).write.options(**options).parquet(path)


def _get_range_ordered_files(df: DataFrame, key: str) -> list[str]:
    """Return the input file names in ascending key order, or an empty list if any overlap or are too large."""
    if not is_file_scan(df) or len(df.inputFiles()) < 2:
        return []
    metadata = df.metadataColumn("_metadata")
    keys_df = df.select(key, metadata["file_name"], metadata["file_size"]).toDF(
        "key", "name", "n_bytes"
    )
    aggs = map(
        F.expr, ["min(key) AS low", "max(key) AS high", "max(n_bytes) AS n_bytes"]
    )
    files = keys_df.groupBy("name").agg(*aggs).collect()
    max_bytes = MAX_FILE_TASKS * get_advisory_partition_bytes(df)
    if any(file.low is None or file.n_bytes > max_bytes for file in files):
        return []
    files.sort(key=lambda file: file.low)
    are_disjoint = all(
        previous.high < current.low for previous, current in pairwise(files)
    )
    return [file.name for file in files] if are_disjoint else []
