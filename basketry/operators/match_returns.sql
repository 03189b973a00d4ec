-- Each return with the purchase before it that brought the stock to the level the return finds.
WITH moves AS (
    SELECT customer_id, product_id, invoice_id, invoice_date, quantity < 0 AS is_return,
           row_number() OVER (PARTITION BY customer_id, product_id ORDER BY invoice_date, quantity < 0, invoice_id) AS n
    FROM invoice_lines WHERE quantity <> 0
), stock AS (
    SELECT *, sum(CASE WHEN is_return THEN -1 ELSE 1 END) OVER (PARTITION BY customer_id, product_id ORDER BY n)
              + CAST(is_return AS INTEGER) AS level
    FROM moves
), paired AS (
    SELECT *, lag(CASE WHEN NOT is_return THEN invoice_id END) OVER w AS purchase_invoice_id,
           lag(CASE WHEN NOT is_return THEN invoice_date END) OVER w AS purchase_date
    FROM stock WINDOW w AS (PARTITION BY customer_id, product_id, level ORDER BY n)
)
SELECT customer_id, product_id, invoice_id AS return_invoice_id, invoice_date AS return_date,
       purchase_invoice_id, purchase_date, invoice_date - purchase_date AS days_kept
FROM paired WHERE is_return
