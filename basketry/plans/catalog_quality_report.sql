-- Catalog rows breaking each rule, zeros included, with the total row count.
WITH c AS (
    SELECT *, lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS norm FROM catalog_variants
), v AS (
    SELECT norm, count(DISTINCT brand) AS texts FROM c GROUP BY norm
), f AS (
    SELECT coalesce(category NOT IN ('DEVICE', 'ACCESSORY', 'SPARE_PART', 'REFILL') OR category IS NULL, false) AS unknown_category,
           coalesce(category = 'REFILL' AND gramm_g IS NULL, false) AS refill_without_grams,
           coalesce(gramm_g IS NOT NULL AND NOT (category = 'REFILL'), false) AS grams_outside_refill,
           coalesce(brand <> regexp_replace(brand, '^\s+|\s+$', '', 'g'), false) AS brand_not_trimmed,
           coalesce(v.texts > 1, false) AS brand_case_variant,
           coalesce(is_bulk AND gramm_g < 500, false) AS bulk_below_tier
    FROM c LEFT JOIN v ON c.norm = v.norm
), total AS (
    SELECT count(*) AS n FROM catalog_variants
), distinct_rows AS (
    SELECT count(*) AS n FROM (SELECT DISTINCT * FROM catalog_variants)
)
SELECT rule, rows, (SELECT n FROM total) AS total FROM (
    SELECT 'unknown_category' AS rule, count(*) FILTER (WHERE unknown_category) AS rows FROM f
    UNION ALL SELECT 'refill_without_grams', count(*) FILTER (WHERE refill_without_grams) FROM f
    UNION ALL SELECT 'grams_outside_refill', count(*) FILTER (WHERE grams_outside_refill) FROM f
    UNION ALL SELECT 'brand_not_trimmed', count(*) FILTER (WHERE brand_not_trimmed) FROM f
    UNION ALL SELECT 'brand_case_variant', count(*) FILTER (WHERE brand_case_variant) FROM f
    UNION ALL SELECT 'bulk_below_tier', count(*) FILTER (WHERE bulk_below_tier) FROM f
    UNION ALL SELECT 'repeated_rows', (SELECT n FROM total) - (SELECT n FROM distinct_rows)
)
