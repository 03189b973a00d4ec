-- Listed bulk refills as universe rows; the name's parts are joined by spaces, NULLs and an empty suffix left out.
SELECT concat_ws(' ', brand, 'Refill Liquid', scent, CAST(gramm_g AS VARCHAR),
                 nullif(regexp_replace(suffix, '^\s+|\s+$', '', 'g'), '')) AS product_name,
       brand, 'REFILL' AS category, CAST(gramm_g AS INTEGER) AS gramm_g, true AS is_bulk
FROM catalog_variants
WHERE is_bulk AND category = 'REFILL'
