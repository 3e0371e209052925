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
country_counts AS (
  SELECT customer_id, country, count(*) AS n FROM txn_all WHERE customer_id IS NOT NULL GROUP BY ALL
),
modal_country AS (
  SELECT customer_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rn
    FROM country_counts) WHERE rn = 1
),
customer_base AS (
  SELECT customer_id,
    min(invoice_ts) FILTER (WHERE transaction_type = 'sale') AS first_purchase_date,
    max(invoice_ts) FILTER (WHERE transaction_type = 'sale') AS last_purchase_date,
    count(DISTINCT invoice) AS order_count,
    count(DISTINCT invoice) FILTER (WHERE transaction_type = 'sale') AS sale_order_count,
    count(DISTINCT invoice) FILTER (WHERE transaction_type = 'cancellation') AS cancellation_order_count,
    coalesce(sum(quantity) FILTER (WHERE transaction_type IN ('sale', 'free_item')), 0) AS item_count,
    coalesce(sum(line_value) FILTER (WHERE transaction_type = 'sale'), 0) AS gross_revenue,
    -coalesce(sum(line_value) FILTER (WHERE transaction_type = 'cancellation'), 0) AS return_value,
    count(DISTINCT date_trunc('month', invoice_ts)) FILTER (WHERE transaction_type = 'sale') AS active_months
  FROM txn_all
  WHERE customer_id IS NOT NULL AND transaction_type IN ('sale', 'cancellation', 'free_item')
  GROUP BY customer_id
),
customers AS (
  SELECT b.customer_id, c.country, first_purchase_date, last_purchase_date, order_count,
    sale_order_count, cancellation_order_count, item_count, gross_revenue, return_value,
    gross_revenue - return_value AS net_revenue, active_months,
    CASE WHEN sale_order_count > 0
         THEN CAST(gross_revenue - return_value AS DOUBLE) / sale_order_count END AS average_order_value
  FROM customer_base b JOIN modal_country c USING (customer_id)
)
SELECT * FROM customers
