-- One row per sample request: the pool's row count (repeated rows included) and whether the request fits.
-- Requests: device 5, accessory 10, spare_part 8, refill 74, bulk_refill 1.
WITH tagged AS (
    SELECT CASE WHEN category = 'DEVICE' THEN 'device'
                WHEN category = 'ACCESSORY' THEN 'accessory'
                WHEN category = 'SPARE_PART' THEN 'spare_part'
                WHEN category = 'REFILL' AND is_bulk THEN 'bulk_refill'
                WHEN category = 'REFILL' THEN 'refill' END AS pool
    FROM catalog_variants
), counts AS (
    SELECT pool, count(*) AS available FROM tagged WHERE pool IS NOT NULL GROUP BY pool
), requests(pool, requested) AS (
    VALUES ('device', 5), ('accessory', 10), ('spare_part', 8), ('refill', 74), ('bulk_refill', 1)
)
SELECT r.pool,
       CAST(r.requested AS BIGINT) AS requested,
       CAST(coalesce(c.available, 0) AS BIGINT) AS available,
       r.requested >= 0 AND r.requested <= coalesce(c.available, 0) AS ok
FROM requests r
LEFT JOIN counts c ON r.pool = c.pool
