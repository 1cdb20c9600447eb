-- needs: sat_order_core, sat_line_measures, lnk_order_customer, customer_history, sales_fact
WITH sales AS (
  SELECT h_customer_pk, date_trunc('month', order_date_key) AS month, net_amount, date_trunc('month', min(order_date_key) OVER (PARTITION BY h_customer_pk)) AS cohort
  FROM fct WHERE is_current AND h_customer_pk <> sha256('') AND order_date_key IS NOT NULL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month) AS months_since,
       (SELECT count(DISTINCT h_customer_pk) FROM sales s WHERE s.cohort = sales.cohort) AS cohort_customers,
       count(DISTINCT h_customer_pk) AS active_customers, sum(net_amount) AS net_amount
FROM sales GROUP BY cohort, month
