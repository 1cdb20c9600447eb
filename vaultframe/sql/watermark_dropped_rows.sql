-- needs: sat_order_core, sat_line_measures
SELECT 'sat_order_core' AS satellite, h_order_pk AS hash_key, record_source, load_ts, order_date AS business_date, mark AS watermark, count(*) AS dropped_rows
FROM so_kept WHERE mark IS NOT NULL AND order_date < mark GROUP BY ALL
UNION ALL
SELECT 'sat_order_lineitem_measures', l_order_lineitem_pk, record_source, load_ts, ship_date, mark, count(*)
FROM sl_kept WHERE mark IS NOT NULL AND ship_date < mark GROUP BY ALL
