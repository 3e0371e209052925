WITH a AS (SELECT count(*) AS n FROM invoice_lines GROUP BY invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country, source HAVING count(*) > 1),
b AS (SELECT count(*) AS n FROM invoice_lines GROUP BY invoice, stock_code, quantity, invoice_ts, price, customer_id HAVING count(*) > 1),
t AS (SELECT count(*) AS total FROM invoice_lines)
SELECT 'all_columns' AS basis, coalesce(sum(n), 0) AS duplicate_rows, coalesce(sum(n), 0) * 100.0 / (SELECT total FROM t) AS duplicate_pct,
  coalesce(sum(n - 1), 0) AS extra_rows FROM a
UNION ALL
SELECT 'business_key', coalesce(sum(n), 0), coalesce(sum(n), 0) * 100.0 / (SELECT total FROM t), coalesce(sum(n - 1), 0) FROM b
