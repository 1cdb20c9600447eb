cust_versions AS (
  SELECT a.*,
         sha256(coalesce(c_phone, '') || '|' || coalesce(CAST(c_acctbal AS VARCHAR), '') || '|' || coalesce(c_address, '') || '|' || source_system || ':CUSTOMER') AS hd_contact,
         sha256(coalesce(c_name, '') || '|' || coalesce(c_mktsegment, '') || '|' || source_system || ':CUSTOMER') AS hd_core
  FROM acc_customer a
  QUALIFY row_number() OVER (PARTITION BY c_custkey, source_system, extract_ts ORDER BY hd_contact DESC, hd_core DESC) = 1)
