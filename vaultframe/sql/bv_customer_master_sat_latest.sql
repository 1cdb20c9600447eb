-- needs: customer_history
-- Every stored customer is a candidate in every run; a version is kept when it differs from the previous run's.
WITH cand AS (
  SELECT h.h_customer_pk, h.bk_customer_id AS bk, h.load_ts AS hub_load_ts, r.run FROM hub_c h JOIN all_runs r ON h.load_ts <= r.run),
vals AS (
  SELECT c.h_customer_pk, c.hub_load_ts, c.run,
         coalesce(m.segment, 'UNKNOWN') AS segment, coalesce(m.vip_flag, false) AS vip_flag, coalesce(m.manager_id, -1) AS manager_id
  FROM cand c LEFT JOIN master_list m ON m.bk = c.bk AND m.run = (SELECT max(extract_ts) FROM acc_master WHERE extract_ts <= c.run)),
best AS (
  SELECT *, sha256(segment || '|' || CAST(vip_flag AS VARCHAR) || '|' || CAST(manager_id AS VARCHAR) || '|SEED:CUSTOMER_MASTER') AS hashdiff
  FROM vals QUALIFY row_number() OVER (PARTITION BY h_customer_pk, run ORDER BY hashdiff DESC) = 1)
SELECT h_customer_pk, segment, vip_flag, manager_id, 'SEED:CUSTOMER_MASTER' AS record_source, run AS effective_from, run AS load_ts, hub_load_ts, hashdiff
FROM (SELECT *, lag(hashdiff) OVER (PARTITION BY h_customer_pk ORDER BY run) AS prev FROM best)
WHERE prev IS NULL OR prev <> hashdiff
