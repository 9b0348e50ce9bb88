"""Reverse index on an array field, mapping each item to the documents that reference it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from docviews.functions.arrays import evaluate_once
from docviews.operators.nesting import explode_list
from docviews.operators.short_ids import decode_ids, encode_id_expr
from docviews.sinks.derived import DerivedTable
from docviews.sinks.snapshot import CommitMetadata


class ReverseIndex(DerivedTable):
    """Stores ``(item, id)`` per document and distinct non-null element of ``field``, range-partitioned by item.

    Once a link is deleted, the source can no longer map a changed film to the document that referenced it. This
    table can, without reading any documents. An item referenced by many documents may span multiple files.
    """

    def __init__(
        self, spark: SparkSession, path: str, document_schema: StructType, field: str
    ):
        schema = StructType(
            [
                StructField("item", document_schema[field].dataType.elementType),
                document_schema["id"],
            ]
        )
        super().__init__(spark, path, schema, ["item", "id"], sought="item")
        self.field = field
        self._has_texts = schema["item"].dataType == StringType()

    def listing(self, items: DataFrame) -> DataFrame:
        """Return the ``(item, id)`` rows whose item appears in ``items.id``."""
        return self.read(among=items.selectExpr("id AS item"))

    def start_over(
        self, index_name: str, documents: DataFrame, metadata: CommitMetadata
    ) -> None:
        self.replace(
            explode_list(
                documents, f"array_distinct(array_compact({self.field}))", "item", "id"
            ),
            metadata,
        )

    def reads(self, index_name: str) -> Sequence[str]:
        """Project only the array field, encoding string elements as short ids."""
        items_expr = (
            f"transform({self.field}, item -> {encode_id_expr('item')})"
            if self._has_texts
            else self.field
        )
        return [f"{items_expr} AS {self.field}"]

    def apply(
        self, index_name: str, changes: DataFrame, metadata: CommitMetadata
    ) -> None:
        """Explode and write only the added and removed elements, regardless of array size."""
        before, after = (
            f"coalesce(array_compact({side}.{self.field}), array())"
            for side in ("before", "after")
        )
        added_expr, removed_expr = (
            f"transform(array_except({left}, {right}), item -> named_struct('item', item, 'is_lost', {is_removed}))"
            for left, right, is_removed in [
                (after, before, "false"),
                (before, after, "true"),
            ]
        )
        diffs_df = changes.selectExpr(
            "id", f"{evaluate_once(f'concat({added_expr}, {removed_expr})')} AS moves"
        )
        updates_df = explode_list(diffs_df, "moves", "move", "id").select(
            "id", "move.*"
        )
        is_encoded = updates_df.schema["item"].dataType != self.schema["item"].dataType
        self.upsert(
            (
                decode_ids(updates_df, "item")
                if self._has_texts and is_encoded
                else updates_df
            ),
            delete_if="is_lost",
            notes=metadata,
        )
