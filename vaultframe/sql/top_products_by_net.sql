-- needs: sat_order_core, sat_line_measures, lnk_order_customer, customer_history, sales_fact
WITH totals AS (SELECT h_product_pk, sum(net_amount) AS net_amount, count(*) AS sales_lines FROM fct WHERE is_current GROUP BY h_product_pk),
ranked AS (SELECT *, row_number() OVER (ORDER BY net_amount DESC, h_product_pk ASC) AS rank FROM totals)
SELECT CAST(r.rank AS INTEGER) AS rank, r.h_product_pk, p.part_id, r.net_amount, r.sales_lines
FROM ranked r LEFT JOIN (SELECT DISTINCT h_product_pk, part_id FROM dim_p) p USING (h_product_pk) WHERE r.rank <= 10
