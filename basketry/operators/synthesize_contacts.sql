-- Contacts from the vocabulary of the row's locale (seed 42): names are uniform picks of their kind;
-- the e-mail is two more name picks folded to lower-case ASCII letters and digits, joined by a dot,
-- three drawn digits and a drawn domain; the phone is a drawn pattern with each # a drawn digit.
WITH words AS (
    SELECT DISTINCT locale, kind, idx, value FROM contact_words
), sizes AS (
    SELECT locale,
           count(*) FILTER (WHERE kind = 'first_name') AS n_first_name,
           count(*) FILTER (WHERE kind = 'last_name') AS n_last_name,
           count(*) FILTER (WHERE kind = 'email_domain') AS n_email_domain,
           count(*) FILTER (WHERE kind = 'phone_pattern') AS n_phone_pattern
    FROM words GROUP BY locale
), drawn AS (
    SELECT b.*,
           (SELECT w.value FROM words w WHERE w.locale = b.locale AND w.kind = 'first_name'
             AND w.idx = CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'first_name', CAST(b.shopper_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) * b.n_first_name) AS INTEGER)) AS c_first_name,
           (SELECT w.value FROM words w WHERE w.locale = b.locale AND w.kind = 'last_name'
             AND w.idx = CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'last_name', CAST(b.shopper_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) * b.n_last_name) AS INTEGER)) AS c_last_name,
           (SELECT w.value FROM words w WHERE w.locale = b.locale AND w.kind = 'first_name'
             AND w.idx = CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'email_first', CAST(b.shopper_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) * b.n_first_name) AS INTEGER)) AS mail_a,
           (SELECT w.value FROM words w WHERE w.locale = b.locale AND w.kind = 'last_name'
             AND w.idx = CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'email_last', CAST(b.shopper_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) * b.n_last_name) AS INTEGER)) AS mail_b,
           (SELECT w.value FROM words w WHERE w.locale = b.locale AND w.kind = 'email_domain'
             AND w.idx = CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'email_domain', CAST(b.shopper_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) * b.n_email_domain) AS INTEGER)) AS domain,
           (SELECT w.value FROM words w WHERE w.locale = b.locale AND w.kind = 'phone_pattern'
             AND w.idx = CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'phone_pattern', CAST(b.shopper_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) * b.n_phone_pattern) AS INTEGER)) AS pattern,
           (('0x' || substr(md5(concat_ws('|', '42', 'email_digits', CAST(b.shopper_id AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) AS u_digits
    FROM (SELECT s.*, z.n_first_name, z.n_last_name, z.n_email_domain, z.n_phone_pattern
          FROM shoppers s JOIN sizes z ON s.locale = z.locale) b
), folded AS (
    SELECT *,
           nullif(regexp_replace(translate(replace(lower(mail_a), 'ß', 'ss'), 'àáâãäåāăąçćĉčďđèéêëēėęěĝğìíîïīįıĵķĺľłñńňòóôõöøōőŕřśŝşšţťùúûüūůűųŵýÿŷźżž', 'aaaaaaaaaccccddeeeeeeeeggiiiiiiijklllnnnoooooooorrssssttuuuuuuuuwyyyzzz'),
                                 '[^a-z0-9]', '', 'g'), '') AS word_a,
           nullif(regexp_replace(translate(replace(lower(mail_b), 'ß', 'ss'), 'àáâãäåāăąçćĉčďđèéêëēėęěĝğìíîïīįıĵķĺľłñńňòóôõöøōőŕřśŝşšţťùúûüūůűųŵýÿŷźżž', 'aaaaaaaaaccccddeeeeeeeeggiiiiiiijklllnnnoooooooorrssssttuuuuuuuuwyyyzzz'),
                                 '[^a-z0-9]', '', 'g'), '') AS word_b
    FROM drawn
), contacts AS (
    SELECT *,
           coalesce(nullif(concat_ws('.', word_a, word_b), ''), 'user')
               || printf('%03d', CAST(floor(u_digits * 1000) AS INTEGER)) || '@' || domain AS c_email,
           array_to_string(list_transform(string_split(pattern, ''), lambda ch, i:
               CASE WHEN ch = '#' THEN CAST(CAST(floor((('0x' || substr(md5(concat_ws('|', '42', 'phone_digit', CAST(shopper_id AS VARCHAR), CAST(i - 1 AS VARCHAR))), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE) * 10) AS INTEGER) AS VARCHAR)
                    ELSE ch END), '') AS c_phone
    FROM folded
)
SELECT shopper_id, locale, c_first_name AS first_name, c_last_name AS last_name, c_email AS email,
       c_phone AS phone
FROM contacts
