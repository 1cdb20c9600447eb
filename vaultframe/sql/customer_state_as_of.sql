-- needs: customer_history
SELECT hk_customer, as_of_ts, customer_name, market_segment, phone, account_balance, customer_address, business_segment, vip_flag, manager_id
FROM pit_state WHERE as_of_ts <= TIMESTAMP '2024-03-04 12:00:00'
QUALIFY row_number() OVER (PARTITION BY hk_customer ORDER BY as_of_ts DESC) = 1
