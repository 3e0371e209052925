-- Pairs of codes that share at least ten invoices, by a plain self-join.
WITH held AS (
  SELECT DISTINCT invoice, stock_code
  FROM invoice_lines
  WHERE quantity > 0 AND price > 0 AND NOT starts_with(invoice, 'C')
    AND stock_code NOT IN ('B', 'POST', 'DOT', 'C2', 'D', 'S', 'BANK CHARGES', 'ADJUST', 'ADJUST2',
                           'AMAZONFEE', 'CRUK', 'TEST001', 'TEST002')
),
codes AS (SELECT stock_code, count(*) AS invoices FROM held GROUP BY stock_code),
sizes AS (SELECT count(*)::DOUBLE AS s FROM held GROUP BY invoice),
chance AS (SELECT sum(s * (s - 1)) / (sum(s) * sum(s)) AS chance FROM sizes),
pairs AS (
  SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS pair_invoices
  FROM held a JOIN held b ON a.invoice = b.invoice AND a.stock_code < b.stock_code
  GROUP BY ALL
  HAVING count(*) >= 10
)
SELECT stock_code_a, stock_code_b, pair_invoices, a.invoices AS invoices_a, b.invoices AS invoices_b,
       a.invoices * b.invoices * chance AS expected_invoices,
       pair_invoices / (a.invoices * b.invoices * chance) AS lift,
       100.0 * pair_invoices / a.invoices AS pct_a_with_b,
       100.0 * pair_invoices / b.invoices AS pct_b_with_a
FROM pairs
JOIN codes a ON a.stock_code = stock_code_a
JOIN codes b ON b.stock_code = stock_code_b
CROSS JOIN chance
WHERE pair_invoices > a.invoices * b.invoices * chance
