-- needs: lnk_order_customer
SELECT p.h_order_pk, p.h_customer_pk, p.record_source, p.load_ts AS as_of_ts,
       (SELECT max(q.load_ts) FROM lnk_oc q WHERE q.h_order_pk = p.h_order_pk AND q.h_customer_pk = p.h_customer_pk
          AND q.record_source = p.record_source AND q.load_ts <= p.load_ts) AS link_load_ts,
       p.load_ts AS load_ts
FROM lnk_oc p
