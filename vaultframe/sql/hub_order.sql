SELECT order_id AS bk_order_id, record_source, h_order_pk, load_ts FROM stg_o
QUALIFY row_number() OVER (PARTITION BY h_order_pk ORDER BY load_ts, record_source) = 1
