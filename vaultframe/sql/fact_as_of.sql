-- needs: sat_order_core, sat_line_measures, lnk_order_customer, customer_history, sales_fact
SELECT sales_key, h_customer_pk, h_product_pk, order_date_key, extended_price, quantity, discount, net_amount, valid_from
FROM fct WHERE valid_from <= TIMESTAMP '2024-03-04 12:00:00' AND TIMESTAMP '2024-03-04 12:00:00' < valid_to
