-- Monthly sign-up cohorts and the share of each that buys in each month from sign-up to the end month.
WITH members AS (
    SELECT shopper_id AS customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
    FROM shoppers WHERE signup_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month
), grid AS (
    SELECT cohort_month, cohort_size, CAST(o AS INTEGER) AS month_offset
    FROM sizes, range(0, (2025 * 12 + 12) - (year(cohort_month) * 12 + month(cohort_month)) + 1) AS r(o)
), months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS m FROM invoice_lines
), active AS (
    SELECT m2.cohort_month,
           CAST((year(m.m) * 12 + month(m.m)) - (year(m2.cohort_month) * 12 + month(m2.cohort_month)) AS INTEGER)
               AS month_offset,
           count(*) AS active
    FROM months m JOIN members m2 ON m.customer_id = m2.customer_id
    WHERE m.m >= m2.cohort_month AND m.m <= DATE '2025-12-01'
    GROUP BY 1, 2
)
SELECT g.cohort_month, g.month_offset, g.cohort_size, coalesce(a.active, 0) AS active,
       coalesce(a.active, 0) / g.cohort_size::DOUBLE AS share
FROM grid g LEFT JOIN active a ON g.cohort_month = a.cohort_month AND g.month_offset = a.month_offset
