-- needs: sat_order_core, sat_line_measures, lnk_order_customer, customer_history, sales_fact
SELECT * FROM fct
