"""DuckDB reference query for the ``customers`` job."""

CUSTOM_DOCUMENT_VIEW = """
SELECT c_custkey AS id, c_name AS name, c_mktsegment AS segment,
    list({'id': o_orderkey, 'status': o_orderstatus, 'total': o_totalprice} ORDER BY o_orderkey) AS order_list,
    list_sort(list_distinct(list(o_orderpriority))) AS priorities
FROM customer JOIN orders ON o_custkey = c_custkey
WHERE c_name IS NOT NULL
GROUP BY c_custkey, c_name, c_mktsegment
HAVING max(o_orderdate) >= TIMESTAMP '2000-01-01'
"""
