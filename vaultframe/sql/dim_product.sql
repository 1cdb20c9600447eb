-- needs: sat_line_measures
WITH lnk AS (
  SELECT l_order_lineitem_pk, h_product_pk FROM stg_l
  QUALIFY row_number() OVER (PARTITION BY l_order_lineitem_pk ORDER BY load_ts, record_source) = 1),
hub AS (
  SELECT part_id AS bk_part_id, h_product_pk FROM stg_l
  QUALIFY row_number() OVER (PARTITION BY h_product_pk ORDER BY load_ts, record_source) = 1),
latest AS (
  SELECT * FROM sat_line QUALIFY row_number() OVER (PARTITION BY l_order_lineitem_pk ORDER BY load_ts DESC, hashdiff DESC) = 1),
stats AS (
  SELECT k.h_product_pk, min(m.extended_price) AS min_price, max(m.extended_price) AS max_price,
         CAST(sum(CAST(m.extended_price * 100 AS HUGEINT)) AS HUGEINT) AS cents, count(*) AS n
  FROM latest m JOIN lnk k USING (l_order_lineitem_pk) GROUP BY k.h_product_pk)
SELECT h.bk_part_id AS part_id, s.h_product_pk, s.min_price, s.max_price,
       CAST(CAST((2 * s.cents * 10000 + s.n) // (2 * s.n) AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(16, 6)) AS avg_price,
       sha256(s.h_product_pk) AS product_key
FROM stats s JOIN hub h USING (h_product_pk)
