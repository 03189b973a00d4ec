-- The product master and one row per product name that only the catalog has (seed 42): the most frequent combination of
-- brand, category and grams, a price drawn by name, and an id after the largest one in an order drawn by name.
WITH counted AS (
    SELECT product_name, brand, category, gramm_g, count(*) AS n
    FROM catalog_variants
    WHERE category IN ('DEVICE', 'ACCESSORY', 'SPARE_PART', 'REFILL')
      AND product_name NOT IN (SELECT product_name FROM product_master)
    GROUP BY product_name, brand, category, gramm_g
), fresh AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY n DESC, brand, category, gramm_g NULLS LAST) AS k FROM counted)
    WHERE k = 1
), priced AS (
    SELECT f.*, CASE WHEN f.category = 'REFILL' THEN
                    CASE WHEN coalesce(gramm_g, 0) < 500 THEN CAST(coalesce(gramm_g, 0) AS DOUBLE) * 0.55::DOUBLE + 3.0::DOUBLE
                         ELSE CAST(coalesce(gramm_g, 0) AS DOUBLE) * 0.22::DOUBLE + 12.0::DOUBLE END
                ELSE r.lo + (r.hi - r.lo) * (('0x' || substr(md5(concat_ws('|', '42', 'range_price', product_name)), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) END
           * coalesce(m.multiplier, 1.0) * (1.0::DOUBLE + 0.08::DOUBLE * (2.0::DOUBLE * (('0x' || substr(md5(concat_ws('|', '42', 'price_noise', product_name)), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) - 1.0::DOUBLE)) AS x
    FROM fresh f LEFT JOIN price_ranges r ON f.category = r.category LEFT JOIN brand_multipliers m ON f.brand = m.brand
)
SELECT product_id, product_name, brand, category, gramm_g, unit_price FROM product_master
UNION ALL
SELECT row_number() OVER (ORDER BY (('0x' || substr(md5(concat_ws('|', '42', 'shuffle', product_name)), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE), product_name) + (SELECT coalesce(max(product_id), 0) FROM product_master),
       product_name, brand, category, gramm_g,
       CASE WHEN x IS NOT NULL THEN greatest(0.5::DOUBLE, CAST(round_even(x / 0.5::DOUBLE, 0) AS DOUBLE) * 0.5::DOUBLE) END
FROM priced
