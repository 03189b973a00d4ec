-- Each customer's invoices numbered 1..k by date, then old number, then old id; ids rebuilt from the number.
WITH inv AS (
    SELECT customer_id, invoice_id, min(invoice_date) AS invoice_date
    FROM invoice_lines GROUP BY customer_id, invoice_id
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY invoice_date, TRY_CAST(split_part(invoice_id, '-', -1) AS BIGINT) ASC NULLS LAST, invoice_id) AS seq
    FROM inv
)
SELECT customer_id, invoice_id AS old_invoice_id, invoice_date, CAST(seq AS INTEGER) AS seq,
       printf('%d-%s-%06d', customer_id, strftime(invoice_date, '%Y%m%d'), seq) AS new_invoice_id
FROM numbered
