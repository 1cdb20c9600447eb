-- needs: lnk_order_customer
SELECT h_order_pk, count(DISTINCT h_customer_pk) AS customers, min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts,
       arg_max(h_customer_pk, (load_ts, h_customer_pk)) AS latest_customer
FROM lnk_oc GROUP BY h_order_pk HAVING count(DISTINCT h_customer_pk) > 1
