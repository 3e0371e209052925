WITH a AS (SELECT 1)
SELECT substr(invoice, 1, 1) AS prefix, count(*) FILTER (WHERE customer_id IS NOT NULL) AS rows_with_customer,
  count(*) FILTER (WHERE customer_id IS NULL) AS rows_without_customer
FROM invoice_lines GROUP BY ALL
