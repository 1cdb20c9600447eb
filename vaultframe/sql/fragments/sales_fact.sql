lnk_ol AS (
  SELECT l_order_lineitem_pk, h_order_pk, h_product_pk, record_source, load_ts FROM stg_l
  QUALIFY row_number() OVER (PARTITION BY l_order_lineitem_pk ORDER BY load_ts, record_source) = 1),
hub_p AS (
  SELECT part_id AS bk_part_id, h_product_pk, record_source, load_ts FROM stg_l
  QUALIFY row_number() OVER (PARTITION BY h_product_pk ORDER BY load_ts, record_source) = 1),
hub_o AS (
  SELECT order_id AS bk_order_id, record_source, h_order_pk, load_ts FROM stg_o
  QUALIFY row_number() OVER (PARTITION BY h_order_pk ORDER BY load_ts, record_source) = 1),
dim_p AS (
  SELECT DISTINCT k.h_product_pk, sha256(k.h_product_pk) AS product_key, h.bk_part_id AS part_id
  FROM sat_line s JOIN lnk_ol k USING (l_order_lineitem_pk) JOIN hub_p h USING (h_product_pk)),
fv AS (
  SELECT l_order_lineitem_pk AS sales_key, load_ts AS valid_from, extended_price, quantity, discount FROM sat_line
  QUALIFY row_number() OVER (PARTITION BY l_order_lineitem_pk, load_ts ORDER BY hashdiff DESC) = 1),
fb AS (SELECT f.*, k.h_order_pk, k.h_product_pk FROM fv f JOIN lnk_ol k ON k.l_order_lineitem_pk = f.sales_key),
ord AS (
  SELECT h_order_pk, load_ts, order_date FROM sat_order_core
  QUALIFY row_number() OVER (PARTITION BY h_order_pk, load_ts ORDER BY hashdiff DESC) = 1),
lk AS (
  SELECT h_order_pk, load_ts, h_customer_pk FROM lnk_oc
  QUALIFY row_number() OVER (PARTITION BY h_order_pk, load_ts ORDER BY h_customer_pk DESC) = 1),
fo AS (SELECT b.*, o.order_date FROM fb b ASOF JOIN ord o ON o.h_order_pk = b.h_order_pk AND o.load_ts <= b.valid_from),
fc AS (SELECT b.*, l.h_customer_pk FROM fo b ASOF LEFT JOIN lk l ON l.h_order_pk = b.h_order_pk AND l.load_ts <= b.valid_from),
fact_runs AS (SELECT DISTINCT valid_from AS run FROM fc),
fw AS (
  SELECT c.*, lead(valid_from) OVER (PARTITION BY sales_key ORDER BY valid_from) AS next_from,
         coalesce((SELECT min(m.run) FROM fact_runs m WHERE m.run > c.valid_from), (SELECT max(run) FROM all_runs)) AS write_ts
  FROM fc c),
fp AS (
  SELECT *, least(write_ts, CAST(CAST(valid_from AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND) AS probe_ts FROM fw),
fk AS (SELECT f.*, p.as_of_ts AS pit_ts FROM fp f ASOF LEFT JOIN pit_c p ON p.hk_customer = f.h_customer_pk AND p.as_of_ts <= f.probe_ts),
order_bounds AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM sat_order_core),
fct AS (
  SELECT f.sales_key, f.h_customer_pk, f.h_product_pk,
         CASE WHEN f.order_date BETWEEN b.lo AND b.hi THEN f.order_date END AS order_date_key,
         CASE WHEN f.pit_ts IS NOT NULL THEN sha256(f.h_customer_pk || '|' || CAST(CAST(f.pit_ts AS DATE) AS VARCHAR)) END AS customer_key,
         d.product_key, f.extended_price, f.quantity, f.discount,
         f.extended_price * (1 - f.discount) AS net_amount,
         f.valid_from, coalesce(f.next_from, TIMESTAMP '9999-12-31 00:00:00') AS valid_to, f.next_from IS NULL AS is_current,
         CASE WHEN f.next_from IS NULL THEN f.write_ts ELSE f.next_from END AS load_ts
  FROM fk f, order_bounds b LEFT JOIN dim_p d ON d.h_product_pk = f.h_product_pk)
