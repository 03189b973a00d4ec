-- After all appends, the fact is the multiset of all invoice lines, repeats and late arrivals included.
SELECT invoice_id, customer_id, invoice_date, product_id, quantity, revenue, store_id,
       timezone('UTC', loaded_at) AS loaded_at
FROM invoice_lines
