WITH a AS (SELECT * FROM invoice_lines WHERE stock_code IN ('POST', 'DOT', 'C2', 'D', 'S', 'BANK CHARGES', 'ADJUST', 'ADJUST2', 'AMAZONFEE', 'CRUK', 'TEST001', 'TEST002', 'M', 'm', 'B')),
d AS (SELECT stock_code, description, count(*) AS n FROM a WHERE description IS NOT NULL GROUP BY ALL),
m AS (SELECT stock_code, description FROM (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) AS rn FROM d) WHERE rn = 1)
SELECT stock_code, count(*) AS rows, count(*) * 100.0 / (SELECT count(*) FROM invoice_lines) AS pct_of_rows,
  coalesce(any_value(m.description), 'N/A') AS modal_description,
  (SELECT count(*) FROM a) * 100.0 / (SELECT count(*) FROM invoice_lines) AS total_admin_pct
FROM a LEFT JOIN m USING (stock_code) GROUP BY stock_code
