-- needs: customer_history
WITH dimension AS (SELECT * FROM dim_c ),
last_orders AS (SELECT h_customer_pk, max(order_date) AS last_order_date FROM stg_o WHERE customer_id IS NOT NULL GROUP BY ALL),
known AS (
  SELECT d.*, o.last_order_date, coalesce(o.last_order_date < (SELECT CAST(max(load_ts) AS DATE) FROM stg_o) - 365, false) AS erased
  FROM dimension d LEFT JOIN last_orders o USING (h_customer_pk))
SELECT h_customer_pk, valid_from, CASE WHEN NOT erased THEN customer_name END AS customer_name, CASE WHEN NOT erased THEN phone END AS phone,
       CASE WHEN NOT erased THEN customer_address END AS customer_address, market_segment, account_balance, last_order_date, erased
FROM known
