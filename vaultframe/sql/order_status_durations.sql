-- needs: sat_order_core, lnk_order_customer
WITH linked AS (
  SELECT s.* FROM sat_order_core s
  WHERE EXISTS (SELECT 1 FROM lnk_oc l WHERE l.h_order_pk = s.h_order_pk AND l.record_source = s.record_source)),
eff AS (
  SELECT order_status, load_ts AS effective_from,
         coalesce(lead(load_ts) OVER (PARTITION BY h_order_pk, record_source ORDER BY load_ts), TIMESTAMP '9999-12-31 00:00:00') AS effective_to
  FROM linked)
SELECT order_status, count(*) AS intervals,
       avg(epoch(effective_to) - epoch(effective_from)) / 3600.0 AS mean_hours,
       max(epoch(effective_to) - epoch(effective_from)) / 3600.0 AS max_hours
FROM eff WHERE effective_to < TIMESTAMP '9999-12-31 00:00:00' GROUP BY order_status
