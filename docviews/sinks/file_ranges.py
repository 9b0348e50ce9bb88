"""File-level data skipping: find the files in a directory that may contain given keys without opening them.

Parquet statistics are stored in each file's footer, so reading them costs a task per file, and only a short
list of keys can be pushed down. A small index of each file's min and max key has neither limitation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from docviews import storage
from docviews.operators.ordering import add_row_numbers

# Below this file count, opening every file is faster than running the pruning jobs.
MIN_FILES = 32


def write_file_ranges(spark: SparkSession, folder: str, column: StructField) -> int:
    """Index a column's min and max per file in a new directory. Return the file count, or 0 if below ``MIN_FILES``."""
    n_files = sum(
        name.endswith(".parquet") for name in storage.list_names(spark, folder)
    )
    if n_files < MIN_FILES:
        return 0
    file_cols = F.lit(folder.rpartition("/")[2]).alias("folder"), F.col(
        "_metadata.file_name"
    ).alias("file")
    files = spark.read.schema(StructType([column])).parquet(folder).groupBy(*file_cols)
    files.agg(
        F.min(column.name).alias("low"), F.max(column.name).alias("high")
    ).write.parquet(_get_ranges_path(folder))
    return n_files


def find_candidate_files(
    folders: Sequence[str], values_df: DataFrame
) -> dict[str, list[str]]:
    """Return, for each indexed directory of one table, the files whose range contains any of the given values.

    ``values_df`` has a single column. Only the matching file names are collected, which Spark needs anyway
    to plan the scan.
    """
    key_type = values_df.schema[0].dataType
    schema = (
        StructType.fromDDL("folder STRING, file STRING")
        .add("low", key_type)
        .add("high", key_type)
    )
    ranges_df = values_df.sparkSession.read.schema(schema).parquet(
        *map(_get_ranges_path, folders)
    )
    by_name = {folder.rpartition("/")[2]: folder for folder in folders}
    files = {folder: [] for folder in folders}
    for folder_name, file_name in (
        filter_matching_ranges(ranges_df, values_df).select("folder", "file").collect()
    ):
        files[by_name[folder_name]].append(f"{by_name[folder_name]}/{file_name}")
    return files


def filter_matching_ranges(ranges_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Return the distinct ranges that contain a value between ``low`` and ``high``, inclusive. Nulls never match.

    Ranges may overlap. Their endpoints are sorted together with the values, which avoids a range join.
    """
    bounds_df = ranges_df.dropna(subset=["low", "high"]).selectExpr(
        "stack(2, low, -1, high, 1) AS (value, side)", "struct(*) AS range"
    )
    points_df = values_df.toDF("value").dropna().distinct().withColumn("side", F.lit(0))
    ranked_df = add_row_numbers(
        bounds_df.unionByName(points_df, allowMissingColumns=True),
        ["value", "side"],
        "place",
    )
    ranked_bounds_df = add_row_numbers(
        ranked_df.filter("side != 0"), ["place"], "end_no"
    )
    # An endpoint's overall rank minus its rank among endpoints is the number of values before it.
    n_values = F.expr("max(place - end_no) - min(place - end_no) AS n_values")
    return (
        ranked_bounds_df.groupBy("range")
        .agg(n_values)
        .filter("n_values > 0")
        .select("range.*")
    )


def _get_ranges_path(folder: str) -> str:
    """Return the path of the range index. The leading underscore hides it from scans of the directory."""
    return f"{folder}/_files/ranges"
