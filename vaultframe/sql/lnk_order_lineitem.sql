SELECT l_order_lineitem_pk, h_order_pk, h_product_pk, record_source, load_ts FROM stg_l
QUALIFY row_number() OVER (PARTITION BY l_order_lineitem_pk ORDER BY load_ts, record_source) = 1
