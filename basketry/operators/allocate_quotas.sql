-- 74 regular refills split over the brands of the regular refill pool; the first 74 mod B brands
-- in code-point order get one more.
WITH brands AS (
    SELECT brand, count(*) AS brand_rows
    FROM catalog_variants
    WHERE category = 'REFILL' AND NOT is_bulk
    GROUP BY brand
), ranked AS (
    SELECT brand, brand_rows,
           row_number() OVER (ORDER BY brand) AS rk,
           count(*) OVER () AS b
    FROM brands
)
SELECT brand,
       CAST(brand_rows AS BIGINT) AS brand_rows,
       CAST(74 // b + CASE WHEN rk <= 74 % b THEN 1 ELSE 0 END AS BIGINT) AS quota
FROM ranked
