-- needs: sat_order_core, sat_line_measures, lnk_order_customer, customer_history, sales_fact
WITH keyed AS (
  SELECT 'hub_customer' AS table_name, h_customer_pk AS key_text FROM hub_c
  UNION ALL SELECT 'hub_order', h_order_pk FROM hub_o
  UNION ALL SELECT 'hub_product', h_product_pk FROM hub_p
  UNION ALL SELECT 'lnk_order_customer', l_order_customer_pk FROM lnk_oc
  UNION ALL SELECT 'lnk_order_lineitem', l_order_lineitem_pk FROM lnk_ol
  UNION ALL SELECT 'sat_customer_core', h_customer_pk || '|' || record_source || '|' || strftime(load_ts, '%Y-%m-%d %H:%M:%S') FROM sat_cc
  UNION ALL SELECT 'sat_customer_contact', h_customer_pk || '|' || record_source || '|' || strftime(load_ts, '%Y-%m-%d %H:%M:%S') FROM sat_ct
  UNION ALL SELECT 'sat_order_core', h_order_pk || '|' || record_source || '|' || strftime(load_ts, '%Y-%m-%d %H:%M:%S') FROM sat_order_core
  UNION ALL SELECT 'sat_order_lineitem_measures', l_order_lineitem_pk || '|' || record_source || '|' || strftime(load_ts, '%Y-%m-%d %H:%M:%S') FROM sat_line
  UNION ALL SELECT 'dim_customer', h_customer_pk || '|' || CAST(valid_from AS VARCHAR) FROM dim_c
  UNION ALL SELECT 'fct_sales', sales_key || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S') FROM fct)
SELECT table_name, key_text, count(*) AS row_count FROM keyed GROUP BY ALL HAVING count(*) > 1
