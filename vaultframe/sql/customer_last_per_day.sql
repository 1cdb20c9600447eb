-- needs: customer_versions
SELECT c_custkey, source_system, extract_ts, c_name, c_address, c_phone, c_acctbal, c_mktsegment, CAST(extract_ts AS DATE) AS snapshot_date
FROM cust_versions QUALIFY row_number() OVER (PARTITION BY c_custkey, source_system, CAST(extract_ts AS DATE) ORDER BY extract_ts DESC) = 1
