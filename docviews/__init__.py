"""Build nested, search-ready documents from relational tables with Spark and keep them in sync."""

from docviews.plans.index import Index
from docviews.plans.sync import Sync
from docviews.plans.view import ChangePath, Link, Shape, View
from docviews.sinks.positions import PositionStore
from docviews.sinks.table import KeyedTable
from docviews.sources import open_source

__all__ = [
    "ChangePath",
    "Index",
    "KeyedTable",
    "Link",
    "PositionStore",
    "Shape",
    "Sync",
    "View",
    "open_source",
]
