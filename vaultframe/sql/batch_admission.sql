-- One row per landed file; accepted when no earlier-arriving file of the feed has an equal or later extract time.
WITH files AS (
  SELECT 'customer_feed' AS feed, extract_ts, arrived_at, count(*) AS row_count FROM customer_feed GROUP BY ALL
  UNION ALL SELECT 'order_feed', extract_ts, arrived_at, count(*) FROM order_feed GROUP BY ALL
  UNION ALL SELECT 'line_feed', extract_ts, arrived_at, count(*) FROM line_feed GROUP BY ALL
  UNION ALL SELECT 'master_feed', extract_ts, arrived_at, count(*) FROM master_feed GROUP BY ALL)
SELECT feed, timezone('UTC', extract_ts) AS extract_ts, timezone('UTC', arrived_at) AS arrived_at, row_count,
       NOT EXISTS (SELECT 1 FROM files g WHERE g.feed = f.feed AND g.arrived_at < f.arrived_at AND g.extract_ts >= f.extract_ts) AS accepted
FROM files f
