sl_runs AS (SELECT run, row_number() OVER (ORDER BY run) AS rn FROM (SELECT DISTINCT load_ts AS run FROM stg_l)),
sl_marks(rn, mark, stored_max) AS (
  SELECT 1, NULL::DATE,
         (SELECT max(d) FROM (SELECT arg_max(ship_date, hashdiff) AS d FROM stg_l
                              WHERE load_ts = (SELECT run FROM sl_runs WHERE rn = 1) GROUP BY l_order_lineitem_pk, record_source))
  UNION ALL
  SELECT m.rn + 1, coalesce(m.stored_max, DATE '1992-01-02'),
         greatest(m.stored_max,
                  (SELECT max(d) FROM (SELECT arg_max(ship_date, hashdiff) AS d FROM stg_l s
                                       WHERE s.load_ts = (SELECT run FROM sl_runs WHERE rn = m.rn + 1)
                                         AND s.ship_date >= coalesce(m.stored_max, DATE '1992-01-02')
                                       GROUP BY l_order_lineitem_pk, record_source)))
  FROM sl_marks m WHERE m.rn < (SELECT max(rn) FROM sl_runs)),
sl_kept AS (SELECT s.*, k.mark FROM stg_l s JOIN sl_runs r ON s.load_ts = r.run JOIN sl_marks k ON k.rn = r.rn),
sl_red AS (SELECT * FROM sl_kept WHERE mark IS NULL OR ship_date >= mark
           QUALIFY row_number() OVER (PARTITION BY l_order_lineitem_pk, record_source, load_ts ORDER BY hashdiff DESC) = 1),
sat_line AS (
  SELECT l_order_lineitem_pk, quantity, extended_price, discount, tax, ship_date, commit_date, receipt_date, hashdiff, record_source, load_ts
  FROM (SELECT *, lag(hashdiff) OVER (PARTITION BY l_order_lineitem_pk, record_source ORDER BY load_ts) AS prev FROM sl_red)
  WHERE prev IS NULL OR prev <> hashdiff)
