-- needs: sat_order_core, sat_line_measures, lnk_order_customer, customer_history, sales_fact
WITH counts AS (
  SELECT 'hub_customer' AS table_name, 'h_customer_pk' AS column_name, count(*) FILTER (WHERE h_customer_pk IS NULL) AS null_rows FROM hub_c
  UNION ALL SELECT 'hub_customer', 'load_ts', count(*) FILTER (WHERE load_ts IS NULL) FROM hub_c
  UNION ALL SELECT 'hub_customer', 'bk_customer_id', count(*) FILTER (WHERE bk_customer_id IS NULL) FROM hub_c
  UNION ALL SELECT 'hub_order', 'h_order_pk', count(*) FILTER (WHERE h_order_pk IS NULL) FROM hub_o
  UNION ALL SELECT 'hub_order', 'load_ts', count(*) FILTER (WHERE load_ts IS NULL) FROM hub_o
  UNION ALL SELECT 'hub_order', 'bk_order_id', count(*) FILTER (WHERE bk_order_id IS NULL) FROM hub_o
  UNION ALL SELECT 'hub_product', 'h_product_pk', count(*) FILTER (WHERE h_product_pk IS NULL) FROM hub_p
  UNION ALL SELECT 'hub_product', 'load_ts', count(*) FILTER (WHERE load_ts IS NULL) FROM hub_p
  UNION ALL SELECT 'hub_product', 'bk_part_id', count(*) FILTER (WHERE bk_part_id IS NULL) FROM hub_p
  UNION ALL SELECT 'lnk_order_customer', 'l_order_customer_pk', count(*) FILTER (WHERE l_order_customer_pk IS NULL) FROM lnk_oc
  UNION ALL SELECT 'lnk_order_customer', 'h_order_pk', count(*) FILTER (WHERE h_order_pk IS NULL) FROM lnk_oc
  UNION ALL SELECT 'lnk_order_customer', 'h_customer_pk', count(*) FILTER (WHERE h_customer_pk IS NULL) FROM lnk_oc
  UNION ALL SELECT 'lnk_order_customer', 'load_ts', count(*) FILTER (WHERE load_ts IS NULL) FROM lnk_oc
  UNION ALL SELECT 'lnk_order_lineitem', 'l_order_lineitem_pk', count(*) FILTER (WHERE l_order_lineitem_pk IS NULL) FROM lnk_ol
  UNION ALL SELECT 'lnk_order_lineitem', 'h_order_pk', count(*) FILTER (WHERE h_order_pk IS NULL) FROM lnk_ol
  UNION ALL SELECT 'lnk_order_lineitem', 'h_product_pk', count(*) FILTER (WHERE h_product_pk IS NULL) FROM lnk_ol
  UNION ALL SELECT 'lnk_order_lineitem', 'load_ts', count(*) FILTER (WHERE load_ts IS NULL) FROM lnk_ol
  UNION ALL SELECT 'sat_customer_core', 'h_customer_pk', count(*) FILTER (WHERE h_customer_pk IS NULL) FROM sat_cc
  UNION ALL SELECT 'sat_customer_core', 'load_ts', count(*) FILTER (WHERE load_ts IS NULL) FROM sat_cc
  UNION ALL SELECT 'sat_customer_contact', 'h_customer_pk', count(*) FILTER (WHERE h_customer_pk IS NULL) FROM sat_ct
  UNION ALL SELECT 'sat_customer_contact', 'load_ts', count(*) FILTER (WHERE load_ts IS NULL) FROM sat_ct
  UNION ALL SELECT 'sat_order_core', 'h_order_pk', count(*) FILTER (WHERE h_order_pk IS NULL) FROM sat_order_core
  UNION ALL SELECT 'sat_order_core', 'load_ts', count(*) FILTER (WHERE load_ts IS NULL) FROM sat_order_core
  UNION ALL SELECT 'sat_order_lineitem_measures', 'l_order_lineitem_pk', count(*) FILTER (WHERE l_order_lineitem_pk IS NULL) FROM sat_line
  UNION ALL SELECT 'sat_order_lineitem_measures', 'load_ts', count(*) FILTER (WHERE load_ts IS NULL) FROM sat_line
  UNION ALL SELECT 'dim_customer', 'valid_from', count(*) FILTER (WHERE valid_from IS NULL) FROM dim_c
  UNION ALL SELECT 'dim_customer', 'valid_to', count(*) FILTER (WHERE valid_to IS NULL) FROM dim_c
  UNION ALL SELECT 'dim_customer', 'is_current', count(*) FILTER (WHERE is_current IS NULL) FROM dim_c
  UNION ALL SELECT 'fct_sales', 'valid_from', count(*) FILTER (WHERE valid_from IS NULL) FROM fct
  UNION ALL SELECT 'fct_sales', 'valid_to', count(*) FILTER (WHERE valid_to IS NULL) FROM fct
  UNION ALL SELECT 'fct_sales', 'is_current', count(*) FILTER (WHERE is_current IS NULL) FROM fct)
SELECT table_name, column_name, null_rows FROM counts WHERE null_rows > 0
