-- needs: sat_order_core, sat_line_measures, lnk_order_customer, customer_history, sales_fact
SELECT 'hub_customer' AS table_name, load_ts, count(*) AS rows FROM hub_c GROUP BY ALL
UNION ALL SELECT 'hub_order', load_ts, count(*) FROM hub_o GROUP BY ALL
UNION ALL SELECT 'hub_product', load_ts, count(*) FROM hub_p GROUP BY ALL
UNION ALL SELECT 'lnk_order_customer', load_ts, count(*) FROM lnk_oc GROUP BY ALL
UNION ALL SELECT 'lnk_order_lineitem', load_ts, count(*) FROM lnk_ol GROUP BY ALL
UNION ALL SELECT 'sat_customer_core', load_ts, count(*) FROM sat_cc GROUP BY ALL
UNION ALL SELECT 'sat_customer_contact', load_ts, count(*) FROM sat_ct GROUP BY ALL
UNION ALL SELECT 'sat_order_core', load_ts, count(*) FROM sat_order_core GROUP BY ALL
UNION ALL SELECT 'sat_order_lineitem_measures', load_ts, count(*) FROM sat_line GROUP BY ALL
