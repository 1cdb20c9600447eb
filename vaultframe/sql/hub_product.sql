SELECT part_id AS bk_part_id, h_product_pk, record_source, load_ts FROM stg_l
QUALIFY row_number() OVER (PARTITION BY h_product_pk ORDER BY load_ts, record_source) = 1
