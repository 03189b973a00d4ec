-- Base price lo + (hi - lo) x u for devices, accessories and spare parts (seed 42), NULL for a
-- category without a range.
-- A row's draw key is its values (NULL marked) plus its number among equal rows, so repeated
-- rows get their own draws.
WITH marked AS (
    SELECT *, concat_ws('␟', coalesce(CAST(product_name AS VARCHAR), '∅'), coalesce(CAST(brand AS VARCHAR), '∅'), coalesce(CAST(category AS VARCHAR), '∅'), coalesce(CAST(gramm_g AS VARCHAR), '∅'), coalesce(CAST(is_bulk AS VARCHAR), '∅'), coalesce(CAST(scent AS VARCHAR), '∅'), coalesce(CAST(template AS VARCHAR), '∅'), coalesce(CAST(suffix AS VARCHAR), '∅')) AS _values
    FROM catalog_variants
    WHERE category IN ('DEVICE', 'ACCESSORY', 'SPARE_PART')
), keyed AS (
    SELECT *, _values || '␟' || CAST(row_number() OVER (PARTITION BY _values) AS VARCHAR) AS row_key
    FROM marked
)
SELECT k.product_name, k.category, (('0x' || substr(md5(concat_ws('|', '42', 'range_price', CAST(k.row_key AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) AS u,
       r.lo + (r.hi - r.lo) * (('0x' || substr(md5(concat_ws('|', '42', 'range_price', CAST(k.row_key AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) AS base_price
FROM keyed k
LEFT JOIN price_ranges r ON k.category = r.category
