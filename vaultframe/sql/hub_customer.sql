SELECT customer_id AS bk_customer_id, h_customer_pk, record_source, load_ts FROM stg_c
QUALIFY row_number() OVER (PARTITION BY h_customer_pk ORDER BY load_ts, record_source) = 1
