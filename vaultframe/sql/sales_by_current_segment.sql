-- needs: sat_order_core, sat_line_measures, lnk_order_customer, customer_history, sales_fact
SELECT d.market_segment, d.business_segment, count(*) AS sales_lines, sum(f.net_amount) AS net_amount
FROM fct f LEFT JOIN (SELECT * FROM dim_c WHERE is_current) d ON d.h_customer_pk = f.h_customer_pk
WHERE f.is_current GROUP BY d.market_segment, d.business_segment
