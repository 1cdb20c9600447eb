-- needs: lnk_order_customer
SELECT h_order_pk, h_customer_pk, load_ts AS link_load_ts FROM lnk_oc
WHERE load_ts <= TIMESTAMP '2024-03-04 12:00:00'
QUALIFY row_number() OVER (PARTITION BY h_order_pk ORDER BY load_ts DESC, h_customer_pk DESC) = 1
