-- Catalog rows with their sampling pool; rows whose category is not exactly a code are dropped.
SELECT product_name, brand, category, gramm_g, is_bulk, scent, template, suffix,
       CASE WHEN category = 'DEVICE' THEN 'device'
            WHEN category = 'ACCESSORY' THEN 'accessory'
            WHEN category = 'SPARE_PART' THEN 'spare_part'
            WHEN category = 'REFILL' AND is_bulk THEN 'bulk_refill'
            WHEN category = 'REFILL' THEN 'refill' END AS pool
FROM catalog_variants
WHERE category IN ('DEVICE', 'ACCESSORY', 'SPARE_PART', 'REFILL')
