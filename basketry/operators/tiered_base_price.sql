-- Refill base price by weight: grams x 0.55 + 3.0 under 500 g, grams x 0.22 + 12.0 from 500 g;
-- missing grams count as 0.
SELECT product_name, gramm_g, is_bulk,
       CASE WHEN coalesce(gramm_g, 0) < 500
            THEN coalesce(gramm_g, 0) * 0.55::DOUBLE + 3.0::DOUBLE
            ELSE coalesce(gramm_g, 0) * 0.22::DOUBLE + 12.0::DOUBLE END AS base_price
FROM catalog_variants
WHERE category = 'REFILL'
