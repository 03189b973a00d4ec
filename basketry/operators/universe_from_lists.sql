-- Products of separate attribute lists, and the listed bulk refills.
WITH l AS (SELECT list_name, value, grams FROM catalog_lists)
SELECT b.value || ' ' || t.value AS product_name, b.value AS brand,
       CASE t.list_name WHEN 'devices' THEN 'DEVICE' WHEN 'accessories' THEN 'ACCESSORY' ELSE 'SPARE_PART' END AS category,
       CAST(NULL AS INTEGER) AS gramm_g, false AS is_bulk
FROM l b, l t
WHERE b.list_name = 'device_brands' AND t.list_name IN ('devices', 'accessories', 'spare_parts')
  AND b.value IS NOT NULL AND t.value IS NOT NULL
UNION ALL
SELECT b.value || ' Refill Liquid ' || s.value || ' ' || g.grams, b.value, 'REFILL', g.grams, false
FROM l b, l s, l g
WHERE b.list_name = 'refill_brands' AND s.list_name = 'scents' AND g.list_name = 'refill_sizes'
  AND b.value IS NOT NULL AND s.value IS NOT NULL AND g.grams IS NOT NULL
UNION ALL
SELECT concat_ws(' ', brand, 'Refill Liquid', scent, gramm_g, nullif(regexp_replace(suffix, '^\s+|\s+$', '', 'g'), '')),
       brand, 'REFILL', gramm_g, true
FROM bulk_refills
