WITH named AS (
  SELECT * FROM stg_o QUALIFY row_number() OVER (PARTITION BY h_order_pk, record_source, load_ts ORDER BY hashdiff DESC, h_customer_pk DESC) = 1),
moves AS (
  SELECT * FROM named QUALIFY lag(h_customer_pk) OVER (PARTITION BY h_order_pk, record_source ORDER BY load_ts) IS DISTINCT FROM h_customer_pk)
SELECT h_order_pk, record_source, l_order_customer_pk, h_customer_pk, load_ts AS effective_from, load_ts,
       coalesce(lead(load_ts) OVER (PARTITION BY h_order_pk, record_source ORDER BY load_ts), TIMESTAMP '9999-12-31') AS effective_to
FROM moves
