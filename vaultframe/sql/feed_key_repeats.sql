WITH keyed AS (
  SELECT 'customer_feed' AS feed, coalesce(CAST(c_custkey AS VARCHAR), '') || '|' || coalesce(source_system, '') AS key_text, extract_ts,
         md5(CAST((c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment, source_system) AS VARCHAR)) AS row_id
  FROM acc_customer
  UNION ALL
  SELECT 'order_feed', coalesce(CAST(o_orderkey AS VARCHAR), '') || '|' || coalesce(source_system, ''), extract_ts,
         md5(CAST((o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment, source_system) AS VARCHAR))
  FROM acc_order
  UNION ALL
  SELECT 'line_feed', coalesce(CAST(l_orderkey AS VARCHAR), '') || '|' || coalesce(CAST(l_linenumber AS VARCHAR), '') || '|'
         || coalesce(CAST(l_partkey AS VARCHAR), '') || '|' || coalesce(source_system, ''), extract_ts,
         md5(CAST((l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus,
                   l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment, source_system) AS VARCHAR))
  FROM acc_line
  UNION ALL
  SELECT 'master_feed', coalesce(customer_id, ''), extract_ts,
         md5(CAST((customer_id, segment, vip_flag, manager_id) AS VARCHAR))
  FROM acc_master)
SELECT feed, key_text, extract_ts, count(*) AS row_count, count(DISTINCT row_id) AS distinct_rows
FROM keyed GROUP BY feed, key_text, extract_ts HAVING count(*) > 1
