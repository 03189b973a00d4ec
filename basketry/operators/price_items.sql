-- Unit price of every catalog row (seed 42, noise 0.08, step 0.5): base x brand multiplier x
-- (1 + 0.08 x (2v - 1)), rounded half to even to the step, at least one step for the four codes.
-- A row's draw key is its values (NULL marked) plus its number among equal rows, so repeated
-- rows get their own draws.
WITH marked AS (
    SELECT *, concat_ws('␟', coalesce(CAST(product_name AS VARCHAR), '∅'), coalesce(CAST(brand AS VARCHAR), '∅'), coalesce(CAST(category AS VARCHAR), '∅'), coalesce(CAST(gramm_g AS VARCHAR), '∅'), coalesce(CAST(is_bulk AS VARCHAR), '∅'), coalesce(CAST(scent AS VARCHAR), '∅'), coalesce(CAST(template AS VARCHAR), '∅'), coalesce(CAST(suffix AS VARCHAR), '∅')) AS _values
    FROM catalog_variants
), keyed AS (
    SELECT *, _values || '␟' || CAST(row_number() OVER (PARTITION BY _values) AS VARCHAR) AS row_key
    FROM marked
), priced AS (
    SELECT k.*, CASE WHEN k.category IN ('DEVICE', 'ACCESSORY', 'SPARE_PART') THEN (('0x' || substr(md5(concat_ws('|', '42', 'range_price', CAST(k.row_key AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) END AS u,
           (('0x' || substr(md5(concat_ws('|', '42', 'price_noise', CAST(k.row_key AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) AS v,
           r.lo, r.hi, coalesce(b.multiplier, 1.0) AS mult
    FROM keyed k
    LEFT JOIN price_ranges r ON k.category = r.category
    LEFT JOIN brand_multipliers b ON k.brand = b.brand
), x AS (
    SELECT *, (CASE WHEN category IN ('DEVICE', 'ACCESSORY', 'SPARE_PART') THEN lo + (hi - lo) * u
                    WHEN category = 'REFILL' THEN
                        CASE WHEN coalesce(gramm_g, 0) < 500 THEN CAST(coalesce(gramm_g, 0) AS DOUBLE) * 0.55::DOUBLE + 3.0::DOUBLE
                             ELSE CAST(coalesce(gramm_g, 0) AS DOUBLE) * 0.22::DOUBLE + 12.0::DOUBLE END
                    ELSE 10.0::DOUBLE END) * mult
              * (1.0::DOUBLE + 0.08::DOUBLE * (2.0::DOUBLE * v - 1.0::DOUBLE)) AS x
    FROM priced
), rounded AS (
    SELECT *, CAST(round_even(x / 0.5::DOUBLE, 0) AS DOUBLE) * 0.5::DOUBLE AS r FROM x
), unit AS (
    SELECT *, CASE WHEN category IN ('DEVICE', 'ACCESSORY', 'SPARE_PART', 'REFILL') THEN CASE WHEN r < 0.5::DOUBLE THEN 0.5::DOUBLE ELSE r END
                   ELSE r END AS unit_price
    FROM rounded
)
SELECT product_name, brand, category, gramm_g, u, v, unit_price FROM unit
