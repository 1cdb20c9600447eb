-- needs: sat_order_core, sat_line_measures, lnk_order_customer, customer_history, sales_fact
SELECT d.market_segment, count(*) AS sales_lines, sum(f.net_amount) AS net_amount
FROM fct f LEFT JOIN dim_c d
  ON d.h_customer_pk = f.h_customer_pk AND d.valid_from <= CAST(f.valid_from AS DATE) AND CAST(f.valid_from AS DATE) < d.valid_to
WHERE f.is_current GROUP BY d.market_segment
