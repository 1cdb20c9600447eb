-- needs: customer_versions
SELECT c_custkey, source_system, extract_ts AS valid_from,
       coalesce(lead(extract_ts) OVER w, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
       lead(extract_ts) OVER w IS NULL AS is_current, c_acctbal, c_mktsegment
FROM cust_versions WINDOW w AS (PARTITION BY c_custkey, source_system ORDER BY extract_ts)
