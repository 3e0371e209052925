WITH n AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE invoice IS NULL) AS invoice, count(*) FILTER (WHERE stock_code IS NULL) AS stock_code,
  count(*) FILTER (WHERE description IS NULL) AS description, count(*) FILTER (WHERE quantity IS NULL) AS quantity,
  count(*) FILTER (WHERE invoice_ts IS NULL) AS invoice_ts, count(*) FILTER (WHERE price IS NULL) AS price,
  count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE country IS NULL) AS country,
  count(*) FILTER (WHERE source IS NULL) AS source FROM invoice_lines),
u AS (UNPIVOT (SELECT * EXCLUDE (total) FROM n) ON COLUMNS(*) INTO NAME column_name VALUE missing_rows)
SELECT column_name, missing_rows, missing_rows * 100.0 / (SELECT total FROM n) AS missing_pct
FROM u WHERE missing_rows > 0
