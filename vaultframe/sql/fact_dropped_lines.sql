-- needs: sat_order_core, sat_line_measures
WITH v AS (SELECT DISTINCT l_order_lineitem_pk AS sales_key, load_ts AS valid_from FROM sat_line),
lnk AS (SELECT l_order_lineitem_pk, h_order_pk FROM stg_l
        QUALIFY row_number() OVER (PARTITION BY l_order_lineitem_pk ORDER BY load_ts, record_source) = 1),
firsts AS (SELECT h_order_pk, min(load_ts) AS first_order_ts FROM sat_order_core GROUP BY h_order_pk)
SELECT v.sales_key, v.valid_from, k.h_order_pk, f.first_order_ts
FROM v JOIN lnk k ON k.l_order_lineitem_pk = v.sales_key LEFT JOIN firsts f ON f.h_order_pk = k.h_order_pk
WHERE f.first_order_ts IS NULL OR f.first_order_ts > v.valid_from
