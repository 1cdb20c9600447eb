WITH red AS (SELECT * FROM stg_l QUALIFY row_number() OVER (PARTITION BY l_order_lineitem_pk, record_source, load_ts ORDER BY hashdiff DESC) = 1),
chg AS (SELECT *, lag(hashdiff) OVER (PARTITION BY l_order_lineitem_pk, record_source ORDER BY load_ts) AS prev FROM red)
SELECT l_order_lineitem_pk, quantity, extended_price, discount, tax, ship_date, commit_date, receipt_date, hashdiff, record_source, load_ts
FROM chg WHERE prev IS NULL OR prev <> hashdiff
