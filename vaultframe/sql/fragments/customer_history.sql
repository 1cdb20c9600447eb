hub_c AS (
  SELECT customer_id AS bk_customer_id, h_customer_pk, record_source, load_ts FROM stg_c
  QUALIFY row_number() OVER (PARTITION BY h_customer_pk ORDER BY load_ts, record_source) = 1),
sat_cc AS (
  SELECT customer_name, market_segment, record_source, h_customer_pk, load_ts, hd_customer_core AS hashdiff
  FROM (SELECT *, lag(hd_customer_core) OVER (PARTITION BY h_customer_pk, record_source ORDER BY load_ts) AS prev
        FROM (SELECT * FROM stg_c QUALIFY row_number() OVER (PARTITION BY h_customer_pk, record_source, load_ts ORDER BY hd_customer_core DESC) = 1))
  WHERE prev IS NULL OR prev <> hd_customer_core),
sat_ct AS (
  SELECT phone, account_balance, customer_address, record_source, h_customer_pk, load_ts, hd_customer_contact AS hashdiff
  FROM (SELECT *, lag(hd_customer_contact) OVER (PARTITION BY h_customer_pk, record_source ORDER BY load_ts) AS prev
        FROM (SELECT * FROM stg_c QUALIFY row_number() OVER (PARTITION BY h_customer_pk, record_source, load_ts ORDER BY hd_customer_contact DESC) = 1))
  WHERE prev IS NULL OR prev <> hd_customer_contact),
all_runs AS (
  SELECT extract_ts AS run FROM acc_customer UNION SELECT extract_ts FROM acc_order
  UNION SELECT extract_ts FROM acc_line UNION SELECT extract_ts FROM acc_master),
master_list AS (
  SELECT extract_ts AS run, TRY_CAST(TRY_CAST(trim(customer_id) AS DECIMAL(38, 0)) AS BIGINT) AS bk, segment, vip_flag, manager_id
  FROM acc_master WHERE regexp_full_match(trim(customer_id), '[+-]?[0-9]+')),
bv_candidates AS (
  SELECT h.h_customer_pk, h.bk_customer_id AS bk, h.load_ts AS hub_load_ts, r.run, r.list_run
  FROM hub_c h JOIN (SELECT run, (SELECT max(load_ts) FROM hub_c WHERE load_ts < run) AS mark,
                            (SELECT max(extract_ts) FROM acc_master WHERE extract_ts <= run) AS list_run FROM all_runs) r
    ON h.load_ts <= r.run AND (r.mark IS NULL OR h.load_ts >= r.mark)),
bv_values AS (
  SELECT c.h_customer_pk, c.hub_load_ts, c.run,
         coalesce(m.segment, 'UNKNOWN') AS segment, coalesce(m.vip_flag, false) AS vip_flag, coalesce(m.manager_id, -1) AS manager_id
  FROM bv_candidates c LEFT JOIN master_list m ON m.run = c.list_run AND m.bk = c.bk),
bv_best AS (
  SELECT *, sha256(segment || '|' || CAST(vip_flag AS VARCHAR) || '|' || CAST(manager_id AS VARCHAR) || '|SEED:CUSTOMER_MASTER') AS hashdiff
  FROM bv_values
  QUALIFY row_number() OVER (PARTITION BY h_customer_pk, run ORDER BY hashdiff DESC) = 1),
bv AS (
  SELECT h_customer_pk, segment, vip_flag, manager_id, 'SEED:CUSTOMER_MASTER' AS record_source, run AS effective_from, run AS load_ts, hub_load_ts, hashdiff
  FROM bv_best QUALIFY row_number() OVER (PARTITION BY h_customer_pk, hashdiff ORDER BY run) = 1),
pit_instants AS (
  SELECT h_customer_pk AS hk, load_ts AS at FROM sat_cc UNION SELECT h_customer_pk, load_ts FROM sat_ct UNION SELECT h_customer_pk, load_ts FROM bv),
pit_c AS (
  SELECT i.hk AS hk_customer, i.at AS as_of_ts,
         (SELECT max(load_ts) FROM sat_cc s WHERE s.h_customer_pk = i.hk AND s.load_ts <= i.at) AS core_load_ts,
         (SELECT max(load_ts) FROM sat_ct s WHERE s.h_customer_pk = i.hk AND s.load_ts <= i.at) AS contact_load_ts,
         (SELECT max(load_ts) FROM bv s WHERE s.h_customer_pk = i.hk AND s.load_ts <= i.at) AS master_load_ts,
         i.at AS load_ts
  FROM pit_instants i),
pit_state AS (
  SELECT p.hk_customer, p.as_of_ts, c.customer_name, c.market_segment, t.phone, t.account_balance, t.customer_address,
         m.segment AS business_segment, m.vip_flag, m.manager_id
  FROM pit_c p
  LEFT JOIN (SELECT * FROM sat_cc QUALIFY row_number() OVER (PARTITION BY h_customer_pk, load_ts ORDER BY hashdiff DESC) = 1) c
    ON c.h_customer_pk = p.hk_customer AND c.load_ts = p.core_load_ts
  LEFT JOIN (SELECT * FROM sat_ct QUALIFY row_number() OVER (PARTITION BY h_customer_pk, load_ts ORDER BY hashdiff DESC) = 1) t
    ON t.h_customer_pk = p.hk_customer AND t.load_ts = p.contact_load_ts
  LEFT JOIN bv m ON m.h_customer_pk = p.hk_customer AND m.load_ts = p.master_load_ts),
pit_daily AS (
  SELECT * FROM pit_state
  QUALIFY row_number() OVER (PARTITION BY hk_customer, CAST(as_of_ts AS DATE) ORDER BY as_of_ts DESC) = 1),
dim_c AS (
  SELECT hk_customer AS h_customer_pk, CAST(as_of_ts AS DATE) AS valid_from, customer_name, market_segment, phone, account_balance,
         customer_address, business_segment, vip_flag, manager_id,
         sha256(hk_customer || '|' || CAST(CAST(as_of_ts AS DATE) AS VARCHAR)) AS customer_key,
         coalesce(lead(CAST(as_of_ts AS DATE)) OVER (PARTITION BY hk_customer ORDER BY as_of_ts), DATE '9999-12-31') AS valid_to,
         lead(as_of_ts) OVER (PARTITION BY hk_customer ORDER BY as_of_ts) IS NULL AS is_current,
         max(as_of_ts) OVER (PARTITION BY hk_customer) AS load_ts
  FROM pit_daily)
