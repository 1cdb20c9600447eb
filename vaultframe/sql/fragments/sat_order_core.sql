so_runs AS (SELECT run, row_number() OVER (ORDER BY run) AS rn FROM (SELECT DISTINCT load_ts AS run FROM stg_o)),
so_marks(rn, mark, stored_max) AS (
  SELECT 1, NULL::DATE,
         (SELECT max(d) FROM (SELECT arg_max(order_date, hashdiff) AS d FROM stg_o
                              WHERE load_ts = (SELECT run FROM so_runs WHERE rn = 1) GROUP BY h_order_pk, record_source))
  UNION ALL
  SELECT m.rn + 1, coalesce(m.stored_max, DATE '1992-01-01'),
         greatest(m.stored_max,
                  (SELECT max(d) FROM (SELECT arg_max(order_date, hashdiff) AS d FROM stg_o s
                                       WHERE s.load_ts = (SELECT run FROM so_runs WHERE rn = m.rn + 1)
                                         AND s.order_date >= coalesce(m.stored_max, DATE '1992-01-01')
                                       GROUP BY h_order_pk, record_source)))
  FROM so_marks m WHERE m.rn < (SELECT max(rn) FROM so_runs)),
so_kept AS (SELECT s.*, k.mark FROM stg_o s JOIN so_runs r ON s.load_ts = r.run JOIN so_marks k ON k.rn = r.rn),
so_red AS (SELECT * FROM so_kept WHERE mark IS NULL OR order_date >= mark
           QUALIFY row_number() OVER (PARTITION BY h_order_pk, record_source, load_ts ORDER BY hashdiff DESC) = 1),
sat_order_core AS (
  SELECT h_order_pk, order_status, total_price, order_date, order_priority, clerk, ship_priority, order_comment, record_source, load_ts, hashdiff
  FROM (SELECT *, lag(hashdiff) OVER (PARTITION BY h_order_pk, record_source ORDER BY load_ts) AS prev FROM so_red)
  WHERE prev IS NULL OR prev <> hashdiff)
