WITH k AS (SELECT DISTINCT customer_id FROM acc_master),
p AS (SELECT customer_id,
             CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(customer_id) AS DECIMAL(38, 0)) END AS parsed_id
      FROM k)
SELECT p.customer_id, p.parsed_id, c.c_custkey AS custkey
FROM p LEFT JOIN (SELECT DISTINCT c_custkey FROM acc_customer) c ON CAST(c.c_custkey AS DECIMAL(38, 0)) = p.parsed_id
