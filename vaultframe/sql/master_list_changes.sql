-- needs: customer_history
WITH entries AS (
  SELECT *, sha256(segment || '|' || CAST(vip_flag AS VARCHAR) || '|' || CAST(manager_id AS VARCHAR) || '|SEED:CUSTOMER_MASTER') AS hashdiff
  FROM (SELECT extract_ts AS run, dense_rank() OVER (ORDER BY extract_ts) AS list,
               CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+') THEN coalesce(CAST(TRY_CAST(trim(customer_id) AS DECIMAL(38, 0)) AS VARCHAR), customer_id) ELSE customer_id END AS entry,
               coalesce(segment, 'UNKNOWN') AS segment, coalesce(vip_flag, false) AS vip_flag, coalesce(manager_id, -1) AS manager_id
        FROM acc_master)
  QUALIFY row_number() OVER (PARTITION BY run, entry ORDER BY hashdiff DESC) = 1),
lists AS (SELECT DISTINCT list, run FROM entries),
pairs AS (
  SELECT coalesce(n.list, o.list + 1) AS list, n.hashdiff AS new_hash, o.hashdiff AS old_hash, CASE WHEN n.hashdiff IS NULL THEN o.entry ELSE n.entry END AS entry,
         o.segment AS old_segment, n.segment AS new_segment, o.vip_flag AS old_vip_flag, n.vip_flag AS new_vip_flag, o.manager_id AS old_manager_id, n.manager_id AS new_manager_id
  FROM entries n FULL JOIN entries o ON o.list + 1 = n.list AND coalesce('=' || o.entry, '') = coalesce('=' || n.entry, ''))
SELECT l.run AS load_ts, entry, CASE WHEN old_hash IS NULL THEN 'joined' WHEN new_hash IS NULL THEN 'left' ELSE 'changed' END AS change,
       old_segment, new_segment, old_vip_flag, new_vip_flag, old_manager_id, new_manager_id,
       EXISTS (SELECT 1 FROM bv JOIN hub_c USING (h_customer_pk) WHERE bv.load_ts = l.run AND CAST(bk_customer_id AS VARCHAR) = p.entry) AS version_stored
FROM pairs p JOIN lists l USING (list) WHERE new_hash IS DISTINCT FROM old_hash
