-- Consent flags from keyed draws (seed 42), forced to 0 when the contact they need is NULL.
WITH d AS (
    SELECT shopper_id, email, phone,
           (('0x' || substr(md5(concat_ws('|', '42', 'consent_email', CAST(shopper_id AS VARCHAR))), 1, 13))::BIGINT
            / 4503599627370496.0::DOUBLE) AS u_email,
           (('0x' || substr(md5(concat_ws('|', '42', 'consent_sms', CAST(shopper_id AS VARCHAR))), 1, 13))::BIGINT
            / 4503599627370496.0::DOUBLE) AS u_sms,
           (('0x' || substr(md5(concat_ws('|', '42', 'consent_call', CAST(shopper_id AS VARCHAR))), 1, 13))::BIGINT
            / 4503599627370496.0::DOUBLE) AS u_call
    FROM shoppers
)
SELECT shopper_id, u_email, u_sms, u_call,
       CAST(email IS NOT NULL AND u_email < 0.60 AS INTEGER) AS email_opt_in,
       CAST(phone IS NOT NULL AND u_sms < 0.90 AS INTEGER) AS sms_opt_in,
       CAST(phone IS NOT NULL AND u_call < 0.75 AS INTEGER) AS call_opt_in
FROM d
