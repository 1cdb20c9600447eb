line_versions AS (
  SELECT l_orderkey, l_linenumber, l_partkey, source_system, extract_ts, l_quantity, l_extendedprice, l_discount, l_tax, l_shipdate,
         sha256(coalesce(CAST(l_quantity AS VARCHAR), '') || '|' || coalesce(CAST(l_extendedprice AS VARCHAR), '') || '|' || coalesce(CAST(l_discount AS VARCHAR), '') || '|'
                || coalesce(CAST(l_tax AS VARCHAR), '') || '|' || coalesce(CAST(l_shipdate AS VARCHAR), '') || '|' || coalesce(CAST(l_commitdate AS VARCHAR), '') || '|'
                || coalesce(CAST(l_receiptdate AS VARCHAR), '') || '|' || source_system || ':LINEITEM') AS hashdiff
  FROM acc_line
  QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber, l_partkey, source_system, extract_ts ORDER BY hashdiff DESC) = 1),
order_versions AS (
  SELECT o_orderkey, source_system, extract_ts, o_orderstatus, o_orderdate, o_custkey,
         sha256(coalesce(o_orderstatus, '') || '|' || coalesce(CAST(o_totalprice AS VARCHAR), '') || '|' || coalesce(CAST(o_orderdate AS VARCHAR), '') || '|'
                || coalesce(o_orderpriority, '') || '|' || coalesce(o_clerk, '') || '|' || coalesce(CAST(o_shippriority AS VARCHAR), '') || '|'
                || coalesce(o_comment, '') || '|' || source_system || ':ORDERS') AS hashdiff
  FROM acc_order
  QUALIFY row_number() OVER (PARTITION BY o_orderkey, source_system, extract_ts ORDER BY hashdiff DESC, o_custkey DESC NULLS LAST) = 1)
