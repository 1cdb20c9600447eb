lnk_oc AS (
  SELECT record_source, l_order_customer_pk, h_order_pk, h_customer_pk, load_ts FROM stg_o
  QUALIFY row_number() OVER (PARTITION BY l_order_customer_pk ORDER BY load_ts, record_source) = 1)
