-- Shoppers numbered 1..N by sign-up date (NULLs last), ties broken by shopper id.
SELECT shopper_id, signup_date,
       CAST(row_number() OVER (ORDER BY signup_date ASC NULLS LAST, shopper_id) AS BIGINT) AS customer_seq
FROM shoppers
