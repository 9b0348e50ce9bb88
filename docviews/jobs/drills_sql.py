"""DuckDB reference queries for the ``drills`` jobs."""

from docviews.jobs.sync_sql import SYNC_CATALOG

SYNC_RESTART = f"SELECT * EXCLUDE (outcome) FROM ({SYNC_CATALOG})"

# Documents that must be acknowledged after delivery, regardless of how they are batched.
DELIVERED_DOCUMENTS = (
    f"SELECT index_name, id, label FROM ({SYNC_CATALOG}) WHERE outcome != 'kept'"
)
