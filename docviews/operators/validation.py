"""Row-level validation and strict schema enforcement for typed DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from docviews.functions.arrays import true_condition_names


class SchemaError(ValueError):
    """A table has unknown, missing or mistyped fields."""


class RejectedRecordError(ValueError):
    """A record failed validation in strict mode."""


def validate(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add an ``errors`` column listing the names of all rules whose SQL condition is true for the row."""
    return df.selectExpr("*", f"{true_condition_names(rules)} AS errors")


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``errors`` column."""
    return validated.filter("size(errors) = 0").drop("errors")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated.filter("size(errors) > 0")


def fail_on_rejects(
    validated: DataFrame, dataset_name: str, key_col: str = "id"
) -> None:
    """Raise ``RejectedRecordError`` if any row failed validation, reporting one such row's key and errors."""
    rejected_row = rejected(validated).select(key_col, "errors").first()
    if rejected_row:
        raise RejectedRecordError(
            f"{dataset_name}: {key_col} {rejected_row[key_col]} is rejected ({', '.join(rejected_row.errors)})"
        )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match ``schema``, raising ``SchemaError`` if names or types differ at any nesting level."""
    mismatches = list(diff_schemas(df.schema, schema))
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return df if df.columns == schema.names else df.select(*schema.names)


def diff_schemas(
    actual: DataType, expected: DataType, path: str = "", allow_unknown: bool = False
) -> Iterator[str]:
    """Yield a message for each unknown, missing or mistyped field. Field order and nullability are ignored."""
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        prefix = f"{path}." if path else ""
        if not allow_unknown:
            yield from (
                f"unknown field {prefix}{name}"
                for name in actual.names
                if name not in expected.names
            )
        for field in expected:
            field_path = prefix + field.name
            if field.name in actual.names:
                yield from diff_schemas(
                    actual[field.name].dataType,
                    field.dataType,
                    field_path,
                    allow_unknown,
                )
            else:
                yield f"missing field {field_path}"
    elif isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        yield from diff_schemas(
            actual.elementType, expected.elementType, path, allow_unknown
        )
    elif actual.simpleString() != expected.simpleString():
        yield f"field {path} is {actual.simpleString()}, not {expected.simpleString()}"
