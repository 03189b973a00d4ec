-- Shoppers per (field, issue): missing, blank, padded, malformed or not lower-case e-mails, consent without contact.
WITH s AS (
    SELECT *,
           regexp_replace(first_name, '^\s+|\s+$', '', 'g') AS t_first_name,
           regexp_replace(last_name, '^\s+|\s+$', '', 'g') AS t_last_name,
           regexp_replace(email, '^\s+|\s+$', '', 'g') AS t_email,
           regexp_replace(phone, '^\s+|\s+$', '', 'g') AS t_phone
    FROM shoppers
), checks AS (
    SELECT 'first_name' AS field, 'null' AS issue, first_name IS NULL AS hit FROM s
    UNION ALL SELECT 'first_name', 'blank', first_name IS NOT NULL AND t_first_name = '' FROM s
    UNION ALL SELECT 'first_name', 'padded', first_name IS NOT NULL AND t_first_name <> '' AND first_name <> t_first_name FROM s
    UNION ALL SELECT 'last_name', 'null', last_name IS NULL FROM s
    UNION ALL SELECT 'last_name', 'blank', last_name IS NOT NULL AND t_last_name = '' FROM s
    UNION ALL SELECT 'last_name', 'padded', last_name IS NOT NULL AND t_last_name <> '' AND last_name <> t_last_name FROM s
    UNION ALL SELECT 'email', 'null', email IS NULL FROM s
    UNION ALL SELECT 'email', 'blank', email IS NOT NULL AND t_email = '' FROM s
    UNION ALL SELECT 'email', 'padded', email IS NOT NULL AND t_email <> '' AND email <> t_email FROM s
    UNION ALL SELECT 'email', 'malformed', email IS NOT NULL
        AND NOT (regexp_matches(t_email, '^[^@]+@[^@]+$') AND contains(split_part(t_email, '@', 2), '.')) FROM s
    UNION ALL SELECT 'email', 'not_lower', email <> lower(email) FROM s
    UNION ALL SELECT 'phone', 'null', phone IS NULL FROM s
    UNION ALL SELECT 'phone', 'blank', phone IS NOT NULL AND t_phone = '' FROM s
    UNION ALL SELECT 'phone', 'padded', phone IS NOT NULL AND t_phone <> '' AND phone <> t_phone FROM s
    UNION ALL SELECT 'email_opt_in', 'consent_without_contact', email_opt_in = 1 AND (email IS NULL OR t_email = '') FROM s
    UNION ALL SELECT 'email_opt_in', 'null', email_opt_in IS NULL FROM s
    UNION ALL SELECT 'sms_opt_in', 'consent_without_contact', sms_opt_in = 1 AND (phone IS NULL OR t_phone = '') FROM s
    UNION ALL SELECT 'sms_opt_in', 'null', sms_opt_in IS NULL FROM s
    UNION ALL SELECT 'call_opt_in', 'consent_without_contact', call_opt_in = 1 AND (phone IS NULL OR t_phone = '') FROM s
    UNION ALL SELECT 'call_opt_in', 'null', call_opt_in IS NULL FROM s
)
SELECT field, issue, count(*) FILTER (WHERE coalesce(hit, false)) AS shoppers,
       (SELECT count(*) FROM shoppers) AS total
FROM checks GROUP BY field, issue
