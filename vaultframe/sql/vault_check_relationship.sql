-- needs: sat_order_core, sat_line_measures, lnk_order_customer, customer_history, sales_fact
WITH pairs AS (
  SELECT 'lnk_order_customer' AS child_table, 'h_order_pk' AS child_column, h_order_pk AS key_value FROM lnk_oc WHERE h_order_pk NOT IN (SELECT h_order_pk FROM hub_o)
  UNION ALL SELECT 'lnk_order_customer', 'h_customer_pk', h_customer_pk FROM lnk_oc WHERE h_customer_pk NOT IN (SELECT h_customer_pk FROM hub_c)
  UNION ALL SELECT 'lnk_order_lineitem', 'h_order_pk', h_order_pk FROM lnk_ol WHERE h_order_pk NOT IN (SELECT h_order_pk FROM hub_o)
  UNION ALL SELECT 'lnk_order_lineitem', 'h_product_pk', h_product_pk FROM lnk_ol WHERE h_product_pk NOT IN (SELECT h_product_pk FROM hub_p)
  UNION ALL SELECT 'sat_customer_core', 'h_customer_pk', h_customer_pk FROM sat_cc WHERE h_customer_pk NOT IN (SELECT h_customer_pk FROM hub_c)
  UNION ALL SELECT 'sat_customer_contact', 'h_customer_pk', h_customer_pk FROM sat_ct WHERE h_customer_pk NOT IN (SELECT h_customer_pk FROM hub_c)
  UNION ALL SELECT 'sat_order_core', 'h_order_pk', h_order_pk FROM sat_order_core WHERE h_order_pk NOT IN (SELECT h_order_pk FROM hub_o)
  UNION ALL SELECT 'sat_order_lineitem_measures', 'l_order_lineitem_pk', l_order_lineitem_pk FROM sat_line WHERE l_order_lineitem_pk NOT IN (SELECT l_order_lineitem_pk FROM lnk_ol)
  UNION ALL SELECT 'fct_sales', 'h_customer_pk', h_customer_pk FROM fct WHERE h_customer_pk IS NOT NULL AND h_customer_pk NOT IN (SELECT h_customer_pk FROM hub_c))
SELECT child_table, child_column, key_value, count(*) AS child_rows FROM pairs GROUP BY ALL
