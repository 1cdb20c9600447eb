-- needs: sat_order_core, sat_line_measures, lnk_order_customer, customer_history, sales_fact, record_status
WITH latest AS (
  SELECT * FROM record_status QUALIFY row_number() OVER (PARTITION BY hash_key, record_source ORDER BY load_ts DESC) = 1)
SELECT f.sales_key, f.h_customer_pk, f.order_date_key, f.net_amount, (SELECT max(s.load_ts) FROM latest s WHERE s.hash_key = f.sales_key) AS deleted_at
FROM fct f
WHERE f.is_current AND f.sales_key IN (SELECT hash_key FROM latest) AND f.sales_key NOT IN (SELECT hash_key FROM latest WHERE status = 'live')
