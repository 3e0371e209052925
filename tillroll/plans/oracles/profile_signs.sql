WITH t AS (SELECT count(*) AS total FROM invoice_lines)
SELECT 'quantity' AS measure, count(*) FILTER (WHERE quantity < 0) AS negative_rows,
  count(*) FILTER (WHERE quantity = 0) AS zero_rows, count(*) FILTER (WHERE quantity > 0) AS positive_rows,
  count(*) FILTER (WHERE quantity < 0) * 100.0 / count(*) AS negative_pct,
  count(*) FILTER (WHERE quantity = 0) * 100.0 / count(*) AS zero_pct,
  count(*) FILTER (WHERE quantity > 0) * 100.0 / count(*) AS positive_pct,
  CAST(min(quantity) AS DECIMAL(20, 3)) AS min_value, CAST(max(quantity) AS DECIMAL(20, 3)) AS max_value
FROM invoice_lines
UNION ALL
SELECT 'price', count(*) FILTER (WHERE price < 0), count(*) FILTER (WHERE price = 0),
  count(*) FILTER (WHERE price > 0), count(*) FILTER (WHERE price < 0) * 100.0 / count(*),
  count(*) FILTER (WHERE price = 0) * 100.0 / count(*), count(*) FILTER (WHERE price > 0) * 100.0 / count(*),
  CAST(min(price) AS DECIMAL(20, 3)), CAST(max(price) AS DECIMAL(20, 3))
FROM invoice_lines
