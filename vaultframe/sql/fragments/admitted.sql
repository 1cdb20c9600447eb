cf_files AS (SELECT DISTINCT extract_ts, arrived_at FROM customer_feed),
cf_ok AS (SELECT f.* FROM cf_files f WHERE NOT EXISTS (SELECT 1 FROM cf_files g WHERE g.arrived_at < f.arrived_at AND g.extract_ts >= f.extract_ts)),
acc_customer AS (SELECT c.* REPLACE (timezone('UTC', c.extract_ts) AS extract_ts, timezone('UTC', c.arrived_at) AS arrived_at) FROM customer_feed c JOIN cf_ok USING (extract_ts, arrived_at)),
of_files AS (SELECT DISTINCT extract_ts, arrived_at FROM order_feed),
of_ok AS (SELECT f.* FROM of_files f WHERE NOT EXISTS (SELECT 1 FROM of_files g WHERE g.arrived_at < f.arrived_at AND g.extract_ts >= f.extract_ts)),
acc_order AS (SELECT o.* REPLACE (timezone('UTC', o.extract_ts) AS extract_ts, timezone('UTC', o.arrived_at) AS arrived_at) FROM order_feed o JOIN of_ok USING (extract_ts, arrived_at)),
lf_files AS (SELECT DISTINCT extract_ts, arrived_at FROM line_feed),
lf_ok AS (SELECT f.* FROM lf_files f WHERE NOT EXISTS (SELECT 1 FROM lf_files g WHERE g.arrived_at < f.arrived_at AND g.extract_ts >= f.extract_ts)),
acc_line AS (SELECT l.* REPLACE (timezone('UTC', l.extract_ts) AS extract_ts, timezone('UTC', l.arrived_at) AS arrived_at) FROM line_feed l JOIN lf_ok USING (extract_ts, arrived_at)),
mf_files AS (SELECT DISTINCT extract_ts, arrived_at FROM master_feed),
mf_ok AS (SELECT f.* FROM mf_files f WHERE NOT EXISTS (SELECT 1 FROM mf_files g WHERE g.arrived_at < f.arrived_at AND g.extract_ts >= f.extract_ts)),
acc_master AS (SELECT m.* REPLACE (timezone('UTC', m.extract_ts) AS extract_ts, timezone('UTC', m.arrived_at) AS arrived_at) FROM master_feed m JOIN mf_ok USING (extract_ts, arrived_at)),
stg_c AS (
  SELECT c_custkey AS customer_id, c_name AS customer_name, c_address AS customer_address, c_nationkey AS nation_id,
         c_phone AS phone, c_acctbal AS account_balance, c_mktsegment AS market_segment, c_comment AS customer_comment,
         source_system || ':CUSTOMER' AS record_source,
         sha256(coalesce(CAST(c_custkey AS VARCHAR), '')) AS h_customer_pk,
         sha256(coalesce(c_name, '') || '|' || coalesce(c_mktsegment, '') || '|' || source_system || ':CUSTOMER') AS hd_customer_core,
         sha256(coalesce(c_phone, '') || '|' || coalesce(CAST(c_acctbal AS VARCHAR), '') || '|' || coalesce(c_address, '') || '|' || source_system || ':CUSTOMER') AS hd_customer_contact,
         extract_ts AS load_ts
  FROM acc_customer),
stg_o AS (
  SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderstatus AS order_status, o_totalprice AS total_price,
         o_orderdate AS order_date, o_orderpriority AS order_priority, o_clerk AS clerk, o_shippriority AS ship_priority,
         o_comment AS order_comment, source_system || ':ORDERS' AS record_source,
         sha256(coalesce(CAST(o_orderkey AS VARCHAR), '')) AS h_order_pk,
         sha256(coalesce(CAST(o_custkey AS VARCHAR), '')) AS h_customer_pk,
         sha256(coalesce(o_orderstatus, '') || '|' || coalesce(CAST(o_totalprice AS VARCHAR), '') || '|' || coalesce(CAST(o_orderdate AS VARCHAR), '') || '|'
                || coalesce(o_orderpriority, '') || '|' || coalesce(o_clerk, '') || '|' || coalesce(CAST(o_shippriority AS VARCHAR), '') || '|'
                || coalesce(o_comment, '') || '|' || source_system || ':ORDERS') AS hashdiff,
         sha256(coalesce(CAST(o_orderkey AS VARCHAR), '') || '|' || coalesce(CAST(o_custkey AS VARCHAR), '')) AS l_order_customer_pk,
         extract_ts AS load_ts
  FROM acc_order),
stg_l AS (
  SELECT l_orderkey AS order_id, l_linenumber AS line_number, l_partkey AS part_id, l_suppkey AS supplier_id,
         l_quantity AS quantity, l_extendedprice AS extended_price, l_discount AS discount, l_tax AS tax,
         l_returnflag AS return_flag, l_linestatus AS line_status, l_shipdate AS ship_date, l_commitdate AS commit_date,
         l_receiptdate AS receipt_date, l_shipinstruct AS ship_instruct, l_shipmode AS ship_mode, l_comment AS line_comment,
         source_system || ':LINEITEM' AS record_source, extract_ts AS load_ts,
         sha256(coalesce(CAST(l_orderkey AS VARCHAR), '')) AS h_order_pk,
         sha256(coalesce(CAST(l_partkey AS VARCHAR), '')) AS h_product_pk,
         sha256(coalesce(CAST(l_orderkey AS VARCHAR), '') || '|' || coalesce(CAST(l_linenumber AS VARCHAR), '') || '|' || coalesce(CAST(l_partkey AS VARCHAR), '')) AS l_order_lineitem_pk,
         sha256(coalesce(CAST(l_quantity AS VARCHAR), '') || '|' || coalesce(CAST(l_extendedprice AS VARCHAR), '') || '|' || coalesce(CAST(l_discount AS VARCHAR), '') || '|'
                || coalesce(CAST(l_tax AS VARCHAR), '') || '|' || coalesce(CAST(l_shipdate AS VARCHAR), '') || '|' || coalesce(CAST(l_commitdate AS VARCHAR), '') || '|'
                || coalesce(CAST(l_receiptdate AS VARCHAR), '') || '|' || source_system || ':LINEITEM') AS hashdiff
  FROM acc_line)
