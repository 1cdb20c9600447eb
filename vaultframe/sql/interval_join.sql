-- needs: line_versions, customer_versions
WITH civ AS (
  SELECT c_custkey, source_system, extract_ts AS valid_from,
         coalesce(lead(extract_ts) OVER (PARTITION BY c_custkey, source_system ORDER BY extract_ts), TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
         c_mktsegment
  FROM cust_versions)
SELECT o.o_orderkey, o.source_system, o.extract_ts, o.o_custkey, c.source_system AS customer_source, c.valid_from, c.c_mktsegment
FROM order_versions o LEFT JOIN civ c
  ON c.c_custkey = o.o_custkey AND c.valid_from <= o.extract_ts AND o.extract_ts < c.valid_to
WHERE o.o_custkey IS NOT NULL
