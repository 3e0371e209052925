WITH c AS (SELECT country, count(*) AS rows FROM invoice_lines GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, country) AS INTEGER) AS rank, country, rows,
  rows * 100.0 / (SELECT count(*) FROM invoice_lines) AS pct_of_rows
FROM c ORDER BY rows DESC, country LIMIT 15
