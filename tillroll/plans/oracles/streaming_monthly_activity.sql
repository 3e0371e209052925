WITH txn AS (
  SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country, source,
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
  FROM invoice_lines
),
feed_first AS (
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
txn_all AS (
  SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country, transaction_type, line_value FROM txn
  UNION ALL
  SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country, transaction_type, line_value FROM ftxn
),
pairs AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS activity_month
  FROM txn_all WHERE transaction_type = 'sale' AND customer_id IS NOT NULL),
coh AS (SELECT customer_id, min(activity_month) AS cohort_month FROM pairs GROUP BY ALL)
SELECT customer_id, activity_month, cohort_month,
  CAST(12 * (year(activity_month) - year(cohort_month)) + month(activity_month) - month(cohort_month) AS INTEGER) AS month_offset
FROM pairs JOIN coh USING (customer_id)
