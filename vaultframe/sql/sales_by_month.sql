-- needs: sat_order_core, sat_line_measures, lnk_order_customer, customer_history, sales_fact
SELECT strftime(order_date_key, '%Y-%m') AS year_month, count(*) AS sales_lines, sum(quantity) AS quantity, sum(net_amount) AS net_amount
FROM fct WHERE is_current GROUP BY ALL
