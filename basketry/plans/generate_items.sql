-- Product master (seed 42): 5 devices, 10 accessories, 8 spare parts and 1 bulk refill sampled
-- exactly, 74 regular refills over brand quotas, each drawn row priced (noise 0.08, step 0.5) and
-- numbered 1..N in the order of a keyed draw. A drawn row's key tells the pool draw from the quota
-- slot, so copies of one catalog row get their own price and id.
WITH tagged AS (
    SELECT *, CASE WHEN category = 'DEVICE' THEN 'device'
                   WHEN category = 'ACCESSORY' THEN 'accessory'
                   WHEN category = 'SPARE_PART' THEN 'spare_part'
                   WHEN category = 'REFILL' AND is_bulk THEN 'bulk_refill'
                   WHEN category = 'REFILL' THEN 'refill' END AS pool
    FROM catalog_variants
), marked AS (
    SELECT *, concat_ws('␟', coalesce(CAST(product_name AS VARCHAR), '∅'), coalesce(CAST(brand AS VARCHAR), '∅'), coalesce(CAST(category AS VARCHAR), '∅'), coalesce(CAST(gramm_g AS VARCHAR), '∅'), coalesce(CAST(is_bulk AS VARCHAR), '∅'), coalesce(CAST(scent AS VARCHAR), '∅'), coalesce(CAST(template AS VARCHAR), '∅'), coalesce(CAST(suffix AS VARCHAR), '∅'), coalesce(CAST(pool AS VARCHAR), '∅')) AS _values FROM tagged WHERE pool IS NOT NULL
), keyed AS (
    SELECT *, _values || '␟' || CAST(row_number() OVER (PARTITION BY _values) AS VARCHAR) AS row_key
    FROM marked
), brands AS (
    SELECT brand, count(*) AS brand_rows FROM keyed WHERE pool = 'refill' GROUP BY brand
), quotas AS (
    SELECT brand, brand_rows,
           74 // count(*) OVER () + CASE WHEN row_number() OVER (ORDER BY brand) <= 74 % count(*) OVER ()
                                         THEN 1 ELSE 0 END AS quota
    FROM brands
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY brand ORDER BY (('0x' || substr(md5(concat_ws('|', '42', 'sample_by_quota', CAST(row_key AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE), row_key) AS rk
    FROM keyed
    WHERE pool = 'refill'
), slots AS (
    SELECT q.brand, q.brand_rows, q.quota, unnest(generate_series(1, q.quota)) AS slot
    FROM quotas q
    WHERE q.quota > 0
), picks AS (
    SELECT *, CASE WHEN quota <= brand_rows THEN slot
                   ELSE CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'quota_slot', CAST(brand AS VARCHAR), CAST(slot AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) * brand_rows) AS BIGINT) + 1 END AS rk
    FROM slots
), by_quota AS (
    SELECT p.brand, CAST(p.slot AS INTEGER) AS slot, r.product_name, r.category, r.gramm_g, r.is_bulk, r.row_key
    FROM picks p
    JOIN ranked r ON p.brand = r.brand AND p.rk = r.rk
), fixed AS (
    SELECT *, row_number() OVER (PARTITION BY pool ORDER BY (('0x' || substr(md5(concat_ws('|', '42', 'sample_exact', CAST(row_key AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE), row_key) AS frk
    FROM keyed
    WHERE pool IN ('device', 'accessory', 'spare_part', 'bulk_refill')
), drawn AS (
    SELECT product_name, brand, category, gramm_g, 'pool#' || row_key AS draw_key
    FROM fixed
    WHERE frk <= CASE pool WHEN 'device' THEN 5 WHEN 'accessory' THEN 10 WHEN 'spare_part' THEN 8 ELSE 1 END
    UNION ALL
    SELECT product_name, brand, category, gramm_g, 'quota#' || row_key || '#' || CAST(slot AS VARCHAR)
    FROM by_quota
), priced AS (
    SELECT d.*, CASE WHEN d.category IN ('DEVICE', 'ACCESSORY', 'SPARE_PART') THEN (('0x' || substr(md5(concat_ws('|', '42', 'range_price', CAST(d.draw_key AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) END AS u,
           (('0x' || substr(md5(concat_ws('|', '42', 'price_noise', CAST(d.draw_key AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) AS v,
           r.lo, r.hi, coalesce(b.multiplier, 1.0) AS mult
    FROM drawn d
    LEFT JOIN price_ranges r ON d.category = r.category
    LEFT JOIN brand_multipliers b ON d.brand = b.brand
), x AS (
    SELECT *, (CASE WHEN category IN ('DEVICE', 'ACCESSORY', 'SPARE_PART') THEN lo + (hi - lo) * u
                    WHEN category = 'REFILL' THEN
                        CASE WHEN coalesce(gramm_g, 0) < 500 THEN CAST(coalesce(gramm_g, 0) AS DOUBLE) * 0.55::DOUBLE + 3.0::DOUBLE
                             ELSE CAST(coalesce(gramm_g, 0) AS DOUBLE) * 0.22::DOUBLE + 12.0::DOUBLE END
                    ELSE 10.0::DOUBLE END) * mult
              * (1.0::DOUBLE + 0.08::DOUBLE * (2.0::DOUBLE * v - 1.0::DOUBLE)) AS x
    FROM priced
), unit AS (
    SELECT *, CASE WHEN x IS NOT NULL THEN greatest(0.5::DOUBLE, CAST(round_even(x / 0.5::DOUBLE, 0) AS DOUBLE) * 0.5::DOUBLE) END AS unit_price
    FROM x
)
SELECT CAST(row_number() OVER (ORDER BY (('0x' || substr(md5(concat_ws('|', '42', 'shuffle', CAST(draw_key AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE), draw_key) AS BIGINT) AS product_id,
       product_name, brand, category, gramm_g, unit_price
FROM unit
