"""Example of a custom view: customers with nested orders, indexed by the same sync as the catalogue."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from docviews import ChangePath, Index, PositionStore, Shape, Sync, View, open_source
from docviews.catalog.schemas import (
    INSTANT,
    NUMBER,
    TEXT,
    TEXTS,
    WHOLE_NUMBER,
    struct_of,
)
from docviews.operators.nesting import attach_children, collect_children
from docviews.operators.rows import filter_by_keys
from docviews.operators.skew import filter_links_by_keys
from docviews.sources import Tables
from docviews.storage import new_folder_path

SHOP_TABLES = {
    "customer": struct_of(c_custkey=WHOLE_NUMBER, c_name=TEXT, c_mktsegment=TEXT),
    "orders": struct_of(
        o_orderkey=WHOLE_NUMBER,
        o_custkey=WHOLE_NUMBER,
        o_orderstatus=TEXT,
        o_totalprice=NUMBER,
        o_orderdate=INSTANT,
        o_orderpriority=TEXT,
    ),
}


def _build_customer_records(tables: Tables, keys: DataFrame | None) -> DataFrame:
    customers = tables["customer"].selectExpr(
        "c_custkey AS id", "c_name AS name", "c_mktsegment AS segment"
    )
    orders = collect_children(
        filter_links_by_keys(tables["orders"], o_custkey=keys).withColumnRenamed(
            "o_custkey", "id"
        ),
        ["id"],
        "order_list",
        "named_struct('id', o_orderkey, 'status', o_orderstatus, 'total', o_totalprice)",
        labels={"priorities": "o_orderpriority"},
    )
    return attach_children(filter_by_keys(customers, keys), orders)


NEW_ORDERS = ChangePath(
    "customer_order_since", "orders", key="o_custkey", time="o_orderdate"
)

CUSTOMERS = View(
    name="customers",
    paths=[NEW_ORDERS],
    validator={"null_name": "name IS NULL"},
    shape=Shape(
        struct_of(
            id=WHOLE_NUMBER,
            name=TEXT,
            segment=TEXT,
            order_list=ArrayType(struct_of(id=WHOLE_NUMBER, status=TEXT, total=NUMBER)),
            priorities=TEXTS,
        ),
        reads=list(SHOP_TABLES),
        records=_build_customer_records,
    ),
)


def custom_document_view(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2000, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Index customers who have ordered since the given date, including their full order history."""
    output_dir = new_folder_path(spark, "output")
    positions = PositionStore(spark, f"{output_dir}/positions")
    positions.save({NEW_ORDERS.state_key: since})
    index = Index(spark, CUSTOMERS, f"{output_dir}/indexes")
    Sync(open_source(spark, data_dir, SHOP_TABLES), positions, [index]).run_cycle()
    return index.documents.read()
