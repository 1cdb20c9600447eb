WITH lf AS (SELECT l_orderkey, l_linenumber, l_partkey, min(extract_ts) AS line_first_ts FROM acc_line GROUP BY ALL),
ofirst AS (SELECT o_orderkey, min(extract_ts) AS order_first_ts FROM acc_order GROUP BY ALL)
SELECT lf.l_orderkey, lf.l_linenumber, lf.l_partkey, lf.line_first_ts, ofirst.order_first_ts
FROM lf JOIN ofirst ON ofirst.o_orderkey = lf.l_orderkey
WHERE lf.line_first_ts < ofirst.order_first_ts
