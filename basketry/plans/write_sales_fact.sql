-- Written and read back, the sales fact is the multiset of invoice lines without loaded_at.
SELECT invoice_id, customer_id, invoice_date, product_id, quantity, revenue, store_id FROM invoice_lines
