-- needs: customer_history
SELECT h_customer_pk, customer_key, valid_from, market_segment, account_balance, business_segment, vip_flag
FROM dim_c WHERE valid_from <= DATE '2024-03-04' AND DATE '2024-03-04' < valid_to
