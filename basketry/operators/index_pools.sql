-- Product pools by category (bulk and regular refills together) and the store pool, ids numbered from 0.
WITH ids AS (
    SELECT CASE category WHEN 'DEVICE' THEN 'device' WHEN 'REFILL' THEN 'refill'
                         WHEN 'ACCESSORY' THEN 'accessory' WHEN 'SPARE_PART' THEN 'spare_part' END AS pool,
           product_id AS id
    FROM product_master
    UNION ALL
    SELECT 'store', store_id FROM stores
)
SELECT pool, CAST(row_number() OVER (PARTITION BY pool ORDER BY id) - 1 AS INTEGER) AS idx, id,
       CAST(count(*) OVER (PARTITION BY pool) AS INTEGER) AS pool_size
FROM ids WHERE pool IS NOT NULL
