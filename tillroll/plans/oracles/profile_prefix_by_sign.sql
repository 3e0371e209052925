WITH a AS (SELECT 1)
SELECT substr(invoice, 1, 1) AS prefix, count(*) FILTER (WHERE quantity < 0) AS negative_rows,
  count(*) FILTER (WHERE quantity = 0) AS zero_rows, count(*) FILTER (WHERE quantity > 0) AS positive_rows
FROM invoice_lines GROUP BY ALL
