SELECT a.l_suppkey AS row_id, b.l_partkey AS column_id, sum(a.l_quantity * b.l_extendedprice) AS value
FROM lineitem a JOIN lineitem b USING (l_orderkey)
WHERE a.l_suppkey IS NOT NULL AND b.l_partkey IS NOT NULL AND isfinite(a.l_quantity) AND isfinite(b.l_extendedprice)
GROUP BY ALL
