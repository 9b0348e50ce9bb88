"""Inverted indexes over documents, and batch evaluation of saved searches using joins.

A requests table has ``request_id``, ``index_name``, ``field_name`` and ``query_text`` columns, plus
``match_all`` or ``ref_id`` for some search types. It is never assumed to be small, and is
broadcast only when Spark determines that it is small enough.
"""
