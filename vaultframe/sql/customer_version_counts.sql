-- needs: customer_history
SELECT d.h_customer_pk, count(*) AS dim_versions, min(d.valid_from) AS first_valid_from,
       max(CASE WHEN d.is_current THEN d.valid_from END) AS current_valid_from,
       coalesce(any_value(c.n), 0) AS core_versions, coalesce(any_value(t.n), 0) AS contact_versions
FROM dim_c d
LEFT JOIN (SELECT h_customer_pk, count(*) AS n FROM sat_cc GROUP BY ALL) c USING (h_customer_pk)
LEFT JOIN (SELECT h_customer_pk, count(*) AS n FROM sat_ct GROUP BY ALL) t USING (h_customer_pk)
GROUP BY d.h_customer_pk
