WITH baskets AS (SELECT DISTINCT order_id, part_id FROM stg_l WHERE part_id IS NOT NULL),
counts AS (SELECT part_id, count(*) AS n FROM baskets GROUP BY part_id),
pairs AS (
  SELECT a.part_id AS part_a, b.part_id AS part_b, count(*) AS n
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.part_id < b.part_id GROUP BY ALL)
SELECT part_a, part_b, p.n AS baskets_both, a.n AS baskets_a, b.n AS baskets_b,
       p.n::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN counts a ON a.part_id = part_a JOIN counts b ON b.part_id = part_b
