WITH red AS (SELECT * FROM stg_o QUALIFY row_number() OVER (PARTITION BY h_order_pk, record_source, load_ts ORDER BY hashdiff DESC) = 1),
chg AS (SELECT *, lag(hashdiff) OVER (PARTITION BY h_order_pk, record_source ORDER BY load_ts) AS prev FROM red)
SELECT h_order_pk, order_status, total_price, order_date, order_priority, clerk, ship_priority, order_comment, record_source, load_ts, hashdiff
FROM chg WHERE prev IS NULL OR prev <> hashdiff
