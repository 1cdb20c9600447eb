df_files AS (SELECT DISTINCT extract_ts, arrived_at FROM delete_feed),
df_ok AS (SELECT f.* FROM df_files f WHERE NOT EXISTS (SELECT 1 FROM df_files g WHERE g.arrived_at < f.arrived_at AND g.extract_ts >= f.extract_ts)),
notices AS (
  SELECT d_orderkey, d_linenumber, d_partkey, source_system, timezone('UTC', extract_ts) AS load_ts
  FROM delete_feed JOIN df_ok USING (extract_ts, arrived_at)),
deliveries AS (
  SELECT h_order_pk AS hash_key, record_source, load_ts AS delivered, NULL AS deleted FROM stg_o
  UNION SELECT l_order_lineitem_pk, record_source, load_ts, NULL FROM stg_l),
deletions AS (
  SELECT s.h_order_pk AS hash_key, s.record_source, NULL AS delivered, n.load_ts AS deleted
  FROM notices n JOIN stg_o s ON s.order_id = n.d_orderkey AND s.record_source = n.source_system || ':ORDERS'
  WHERE n.d_linenumber IS NULL AND n.d_partkey IS NULL
  UNION SELECT s.l_order_lineitem_pk, s.record_source, NULL, n.load_ts
  FROM notices n JOIN stg_l s ON s.order_id = n.d_orderkey AND s.record_source = n.source_system || ':LINEITEM'
  WHERE (n.d_linenumber IS NULL AND n.d_partkey IS NULL) OR (n.d_linenumber = s.line_number AND n.d_partkey = s.part_id)),
-- a key is deleted when its last deletion is not older than its last delivery
standing AS (
  SELECT hash_key, record_source, load_ts, max(max(delivered)) OVER up_to AS last_delivered, max(max(deleted)) OVER up_to AS last_deleted
  FROM (SELECT *, coalesce(delivered, deleted) AS load_ts FROM (FROM deliveries UNION ALL FROM deletions))
  GROUP BY hash_key, record_source, load_ts
  WINDOW up_to AS (PARTITION BY hash_key, record_source ORDER BY load_ts)),
statuses AS (
  SELECT hash_key, record_source, load_ts, CASE WHEN last_deleted >= last_delivered THEN 'deleted' ELSE 'live' END AS status
  FROM standing WHERE last_delivered IS NOT NULL),
record_status AS (
  SELECT * FROM statuses
  QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY hash_key, record_source ORDER BY load_ts))
