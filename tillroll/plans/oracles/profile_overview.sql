WITH a AS (SELECT 1)
SELECT count(*) AS row_count, 9 AS column_count, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
  CAST(floor(date_diff('second', min(invoice_ts), max(invoice_ts)) / 86400) AS INTEGER) AS span_days,
  floor(date_diff('second', min(invoice_ts), max(invoice_ts)) / 86400) / 365.25 AS span_years,
  count(DISTINCT invoice) AS distinct_invoices, count(DISTINCT customer_id) AS distinct_customers,
  count(DISTINCT stock_code) AS distinct_codes, count(DISTINCT country) AS distinct_countries
FROM invoice_lines
