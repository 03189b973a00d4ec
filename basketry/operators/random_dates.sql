-- A sign-up date per shopper, uniform over 2015-01-01..2025-12-31 (4018 days) from a keyed draw (seed 42).
WITH d AS (
    SELECT shopper_id,
           (('0x' || substr(md5(concat_ws('|', '42', 'signup_date', CAST(shopper_id AS VARCHAR))), 1, 13))::BIGINT
            / 4503599627370496.0::DOUBLE) AS u
    FROM shoppers
)
SELECT shopper_id, u, DATE '2015-01-01' + CAST(floor(u * 4018) AS INTEGER) AS created_at FROM d
