-- Each contact field kept when its own keyed draw (seed 42) is below its keep rate, else NULL.
WITH d AS (
    SELECT shopper_id, first_name, last_name, email, phone,
           (('0x' || substr(md5(concat_ws('|', '42', 'keep_first_name', CAST(shopper_id AS VARCHAR))), 1, 13))::BIGINT
            / 4503599627370496.0::DOUBLE) AS u_first,
           (('0x' || substr(md5(concat_ws('|', '42', 'keep_last_name', CAST(shopper_id AS VARCHAR))), 1, 13))::BIGINT
            / 4503599627370496.0::DOUBLE) AS u_last,
           (('0x' || substr(md5(concat_ws('|', '42', 'keep_email', CAST(shopper_id AS VARCHAR))), 1, 13))::BIGINT
            / 4503599627370496.0::DOUBLE) AS u_email,
           (('0x' || substr(md5(concat_ws('|', '42', 'keep_phone', CAST(shopper_id AS VARCHAR))), 1, 13))::BIGINT
            / 4503599627370496.0::DOUBLE) AS u_phone
    FROM shoppers
)
SELECT shopper_id, u_first, u_last, u_email, u_phone,
       CASE WHEN u_first < 0.90 THEN first_name END AS first_name,
       CASE WHEN u_last < 0.60 THEN last_name END AS last_name,
       CASE WHEN u_email < 0.70 THEN email END AS email,
       CASE WHEN u_phone < 0.80 THEN phone END AS phone
FROM d
