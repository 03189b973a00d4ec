-- Days between purchase days of refills of one brand or scent, by refills bought.
WITH refills AS (
    SELECT product_id, brand,
           CASE WHEN starts_with(product_name, brand || ' Refill Liquid ') AND gramm_g IS NOT NULL
                THEN nullif(regexp_extract(substr(product_name, length(brand || ' Refill Liquid ') + 1),
                                           '(?s)^(.+?) ' || gramm_g || '(?: .+)?$', 1), '') END AS scent
    FROM product_master WHERE category = 'REFILL'
), named AS (
    SELECT product_id, 'brand' AS level, brand AS name FROM refills
    UNION ALL SELECT product_id, 'scent', scent FROM refills WHERE scent IS NOT NULL
), days AS (
    SELECT customer_id, level, name, invoice_date, count(*) AS refills
    FROM invoice_lines JOIN named USING (product_id) WHERE quantity > 0 GROUP BY ALL
), gaps AS (
    SELECT *, lead(invoice_date) OVER (PARTITION BY customer_id, level, name ORDER BY invoice_date) - invoice_date AS gap FROM days
)
SELECT level, name, refills, count(*) AS intervals, avg(gap) AS mean_days, median(gap) AS median_days
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
