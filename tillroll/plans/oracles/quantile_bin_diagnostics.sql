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
country_counts AS (
  SELECT customer_id, country, count(*) AS n FROM txn WHERE customer_id IS NOT NULL GROUP BY ALL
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
  FROM txn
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
),
snapshot AS (SELECT CAST(max(invoice_ts) AS DATE) + 1 AS s FROM invoice_lines),
rfm AS (
  SELECT customer_id, country, first_purchase_date, last_purchase_date,
    CAST(date_diff('day', CAST(last_purchase_date AS DATE), s) AS INTEGER) AS recency_days,
    sale_order_count AS frequency, net_revenue AS monetary
  FROM customers, snapshot WHERE sale_order_count > 0
),
l AS (SELECT 'recency_days' AS metric, CAST(recency_days AS DOUBLE) AS x FROM rfm
  UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM rfm
  UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM rfm),
e AS (SELECT metric, 3 AS bins, quantile_cont(x, [0, 1/3, 2/3, 1]) AS edges, count(DISTINCT x) AS dv FROM l GROUP BY metric
  UNION ALL SELECT metric, 4, quantile_cont(x, [0, 0.25, 0.5, 0.75, 1]), count(DISTINCT x) FROM l GROUP BY metric
  UNION ALL SELECT metric, 5, quantile_cont(x, [0, 0.2, 0.4, 0.6, 0.8, 1]), count(DISTINCT x) FROM l GROUP BY metric)
SELECT metric, CAST(bins AS INTEGER) AS bins, dv AS distinct_values, edges,
  CAST(len(list_distinct(edges)) AS INTEGER) AS distinct_edges,
  CAST(len(list_distinct(edges)) - 1 AS INTEGER) AS effective_bins FROM e
