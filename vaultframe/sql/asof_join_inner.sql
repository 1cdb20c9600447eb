-- needs: line_versions
SELECT p.l_orderkey, p.l_linenumber, p.l_partkey, p.source_system, p.extract_ts,
       o.extract_ts AS order_ts, o.o_orderstatus, o.o_orderdate, o.o_custkey
FROM line_versions p ASOF JOIN order_versions o
  ON o.o_orderkey = p.l_orderkey AND o.source_system = p.source_system AND o.extract_ts <= p.extract_ts
