-- needs: sat_order_core, sat_line_measures, customer_history
WITH files AS (
  SELECT 'customer_feed' AS feed, extract_ts, arrived_at, count(*) AS n, (extract_ts, arrived_at) IN (SELECT (extract_ts, arrived_at) FROM cf_ok) AS accepted FROM customer_feed GROUP BY ALL
  UNION ALL SELECT 'order_feed', extract_ts, arrived_at, count(*), (extract_ts, arrived_at) IN (SELECT (extract_ts, arrived_at) FROM of_ok) FROM order_feed GROUP BY ALL
  UNION ALL SELECT 'line_feed', extract_ts, arrived_at, count(*), (extract_ts, arrived_at) IN (SELECT (extract_ts, arrived_at) FROM lf_ok) FROM line_feed GROUP BY ALL),
-- fate of every accepted row: late, or one of its key's rows in the file
fates AS (
  SELECT 'sat_customer_core' AS satellite, 'customer_feed' AS feed, load_ts, false AS late, h_customer_pk AS hk, record_source FROM stg_c
  UNION ALL SELECT 'sat_customer_contact', 'customer_feed', load_ts, false, h_customer_pk, record_source FROM stg_c
  UNION ALL SELECT 'sat_order_core', 'order_feed', load_ts, mark IS NOT NULL AND order_date < mark, h_order_pk, record_source FROM so_kept
  UNION ALL SELECT 'sat_order_lineitem_measures', 'line_feed', load_ts, mark IS NOT NULL AND ship_date < mark, l_order_lineitem_pk, record_source FROM sl_kept),
per_run AS (
  SELECT satellite, load_ts, count(*) FILTER (late) AS late, count(*) FILTER (NOT late) AS in_time, count(DISTINCT (hk, record_source)) FILTER (NOT late) AS versions
  FROM fates GROUP BY ALL),
kept AS (
  SELECT 'sat_customer_core' AS satellite, load_ts, count(*) AS n FROM sat_cc GROUP BY ALL
  UNION ALL SELECT 'sat_customer_contact', load_ts, count(*) FROM sat_ct GROUP BY ALL
  UNION ALL SELECT 'sat_order_core', load_ts, count(*) FROM sat_order_core GROUP BY ALL
  UNION ALL SELECT 'sat_order_lineitem_measures', load_ts, count(*) FROM sat_line GROUP BY ALL)
SELECT s.satellite, timezone('UTC', f.extract_ts) AS extract_ts, timezone('UTC', f.arrived_at) AS arrived_at, f.n AS landed_rows,
       CASE WHEN f.accepted THEN 0 ELSE f.n END AS rejected_rows, coalesce(r.late, 0) AS late_rows, coalesce(r.in_time - r.versions, 0) AS repeated_rows,
       coalesce(r.versions, 0) - coalesce(k.n, 0) AS unchanged_rows, coalesce(k.n, 0) AS stored_rows
FROM files f JOIN (SELECT DISTINCT satellite, feed FROM fates) s USING (feed)
LEFT JOIN per_run r ON f.accepted AND r.satellite = s.satellite AND r.load_ts = timezone('UTC', f.extract_ts)
LEFT JOIN kept k ON f.accepted AND k.satellite = s.satellite AND k.load_ts = timezone('UTC', f.extract_ts)
