-- Customer master with consent settled and 'n/a' for missing contacts.
WITH s AS (
    SELECT *, coalesce(regexp_full_match(email, '\s*'), true) AS no_email, coalesce(regexp_full_match(phone, '\s*'), true) AS no_phone
    FROM shoppers
)
SELECT shopper_id, signup_date,
       CASE WHEN coalesce(regexp_full_match(first_name, '\s*'), true) THEN 'n/a' ELSE first_name END AS first_name,
       CASE WHEN coalesce(regexp_full_match(last_name, '\s*'), true) THEN 'n/a' ELSE last_name END AS last_name,
       CASE WHEN no_email THEN 'n/a' ELSE email END AS email,
       CASE WHEN no_phone THEN 'n/a' ELSE phone END AS phone,
       CASE WHEN no_email THEN 0 ELSE coalesce(email_opt_in, 0) END AS email_opt_in,
       CASE WHEN no_phone THEN 0 ELSE coalesce(sms_opt_in, 0) END AS sms_opt_in,
       CASE WHEN no_phone THEN 0 ELSE coalesce(call_opt_in, 0) END AS call_opt_in
FROM s
