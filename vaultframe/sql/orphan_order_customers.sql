SELECT o_custkey, count(DISTINCT o_orderkey) AS orders, min(extract_ts) AS first_ts
FROM acc_order o
WHERE o_custkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM acc_customer c WHERE c.c_custkey = o.o_custkey)
GROUP BY o_custkey
