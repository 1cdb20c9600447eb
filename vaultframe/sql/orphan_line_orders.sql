SELECT l_orderkey, count(DISTINCT (l_linenumber, l_partkey)) AS line_keys, min(extract_ts) AS first_ts
FROM acc_line l
WHERE NOT EXISTS (SELECT 1 FROM acc_order o WHERE o.o_orderkey = l.l_orderkey)
GROUP BY l_orderkey
