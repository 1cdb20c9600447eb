-- needs: sat_order_core, lnk_order_customer
WITH linked AS (
  SELECT s.* FROM sat_order_core s
  WHERE EXISTS (SELECT 1 FROM lnk_oc l WHERE l.h_order_pk = s.h_order_pk AND l.record_source = s.record_source)),
eff AS (
  SELECT h_order_pk, record_source, load_ts AS effective_from, load_ts,
         coalesce(lead(load_ts) OVER (PARTITION BY h_order_pk, record_source ORDER BY load_ts), TIMESTAMP '9999-12-31 00:00:00') AS effective_to
  FROM linked)
SELECT i.h_order_pk, i.record_source, i.effective_from AS as_of_ts, e.load_ts AS eff_load_ts, i.effective_from AS load_ts
FROM (SELECT DISTINCT h_order_pk, record_source, effective_from FROM eff) i
LEFT JOIN eff e ON e.h_order_pk = i.h_order_pk AND e.record_source = i.record_source
              AND e.effective_from <= i.effective_from AND i.effective_from < e.effective_to
