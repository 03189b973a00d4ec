-- The generated variants and the listed bulk refills, duplicates kept.
SELECT * FROM (
WITH brands AS (
    SELECT DISTINCT brand FROM catalog_variants WHERE brand IS NOT NULL
), templates AS (
    SELECT DISTINCT category, template FROM catalog_variants
    WHERE category IN ('DEVICE', 'ACCESSORY', 'SPARE_PART') AND template IS NOT NULL
), scents AS (
    SELECT DISTINCT scent FROM catalog_variants WHERE scent IS NOT NULL
), sizes AS (
    SELECT DISTINCT gramm_g FROM catalog_variants
    WHERE category = 'REFILL' AND NOT is_bulk AND gramm_g IS NOT NULL
)
SELECT b.brand || ' ' || t.template AS product_name, b.brand, t.category,
       CAST(NULL AS INTEGER) AS gramm_g, false AS is_bulk
FROM brands b, templates t
UNION ALL
SELECT b.brand || ' Refill Liquid ' || s.scent || ' ' || CAST(z.gramm_g AS VARCHAR), b.brand, 'REFILL',
       CAST(z.gramm_g AS INTEGER), false
FROM brands b, scents s, sizes z
)
UNION ALL
SELECT * FROM (
SELECT concat_ws(' ', brand, 'Refill Liquid', scent, CAST(gramm_g AS VARCHAR),
                 nullif(regexp_replace(suffix, '^\s+|\s+$', '', 'g'), '')) AS product_name,
       brand, 'REFILL' AS category, CAST(gramm_g AS INTEGER) AS gramm_g, true AS is_bulk
FROM catalog_variants
WHERE is_bulk AND category = 'REFILL'
)
