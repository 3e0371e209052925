WITH feed_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_ref ORDER BY delivery_id) AS rn FROM line_feed)
  WHERE rn = 1
),
ftxn AS (
  SELECT line_ref, arrived_at AS first_arrived_at, invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
    CASE
      WHEN stock_code = 'B' THEN 'bad_debt_adjustment'
      WHEN stock_code IN ('POST', 'DOT', 'C2', 'D', 'S', 'BANK CHARGES', 'ADJUST', 'ADJUST2',
                          'AMAZONFEE', 'CRUK', 'TEST001', 'TEST002') THEN 'non_merchandise'
      WHEN starts_with(invoice, 'C') THEN 'cancellation'
      WHEN quantity < 0 AND price = 0 THEN 'stock_correction'
      WHEN quantity > 0 AND price = 0 AND customer_id IS NOT NULL THEN 'free_item'
      WHEN quantity > 0 AND price > 0 THEN 'sale'
      WHEN quantity > 0 AND price = 0 THEN 'stock_inbound_no_customer'
      ELSE 'unclassified'
    END AS transaction_type,
    CAST(CAST(quantity AS DECIMAL(20, 0)) * price AS DECIMAL(38, 3)) AS line_value
  FROM feed_first
),
d AS (
  SELECT *, CAST(invoice_ts AS DATE) AS invoice_date,
    first_arrived_at < CAST(CAST(invoice_ts AS DATE) + 3 AS TIMESTAMP) AS on_time FROM ftxn)
SELECT invoice_date,
  coalesce(sum(line_value) FILTER (WHERE on_time AND transaction_type = 'sale'), 0) AS gross_sales,
  -coalesce(sum(line_value) FILTER (WHERE on_time AND transaction_type = 'cancellation'), 0) AS returns,
  coalesce(sum(line_value) FILTER (WHERE on_time AND transaction_type = 'sale'), 0)
    + coalesce(sum(line_value) FILTER (WHERE on_time AND transaction_type = 'cancellation'), 0) AS net_sales,
  count(*) FILTER (WHERE on_time) AS on_time_lines, count(*) FILTER (WHERE NOT on_time) AS late_lines
FROM d GROUP BY invoice_date
