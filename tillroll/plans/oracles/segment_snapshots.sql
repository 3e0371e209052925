WITH q20100331_txn AS (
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
  FROM invoice_lines WHERE invoice_ts <= TIMESTAMP '2010-03-31 00:00:00'
),
q20100331_cc AS (
  SELECT customer_id, country, count(*) AS n FROM q20100331_txn WHERE customer_id IS NOT NULL GROUP BY ALL
),
q20100331_mc AS (
  SELECT customer_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rn
    FROM q20100331_cc) WHERE rn = 1
),
q20100331_cb AS (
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
  FROM q20100331_txn
  WHERE customer_id IS NOT NULL AND transaction_type IN ('sale', 'cancellation', 'free_item')
  GROUP BY customer_id
),
q20100331_customers AS (
  SELECT b.customer_id, c.country, first_purchase_date, last_purchase_date, order_count,
    sale_order_count, cancellation_order_count, item_count, gross_revenue, return_value,
    gross_revenue - return_value AS net_revenue, active_months,
    CASE WHEN sale_order_count > 0
         THEN CAST(gross_revenue - return_value AS DOUBLE) / sale_order_count END AS average_order_value
  FROM q20100331_cb b JOIN q20100331_mc c USING (customer_id)
),
q20100331_rfm AS (
  SELECT customer_id, CAST(date_diff('day', CAST(last_purchase_date AS DATE), DATE '2010-04-01') AS INTEGER) AS recency_days,
    sale_order_count AS frequency, net_revenue AS monetary
  FROM q20100331_customers WHERE sale_order_count > 0
),
q20100331_edges AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS me FROM q20100331_rfm
),
q20100331_scored AS (
  SELECT r.*,
    CAST(6 - (1 + len(list_filter(re, lambda e: e < recency_days))) AS INTEGER) AS r_score,
    CAST(CASE WHEN frequency <= 1 THEN 1 WHEN frequency <= 2 THEN 2 WHEN frequency <= 4 THEN 3 WHEN frequency <= 9 THEN 4 ELSE 5 END AS INTEGER) AS f_score,
    CAST(1 + len(list_filter(me, lambda e: e < CAST(monetary AS DOUBLE))) AS INTEGER) AS m_score
  FROM q20100331_rfm r, q20100331_edges
),
q20100331_seg AS (
  SELECT *, r_score + f_score + m_score AS rfm_score_sum,
    concat(r_score, f_score, m_score) AS rfm_score_code,
    CASE
      WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
      WHEN f_score >= 4 AND m_score >= 3 THEN 'Loyal Customers'
      WHEN r_score >= 4 AND f_score BETWEEN 2 AND 3 THEN 'Potential Loyalists'
      WHEN r_score >= 4 AND f_score = 1 THEN 'New Customers'
      WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
      WHEN r_score BETWEEN 2 AND 3 AND f_score <= 2 THEN 'About To Sleep'
      WHEN r_score = 1 AND f_score <= 2 THEN 'Hibernating'
      ELSE 'Need Attention' END AS segment
  FROM q20100331_scored
),
q20100630_txn AS (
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
  FROM invoice_lines WHERE invoice_ts <= TIMESTAMP '2010-06-30 00:00:00'
),
q20100630_cc AS (
  SELECT customer_id, country, count(*) AS n FROM q20100630_txn WHERE customer_id IS NOT NULL GROUP BY ALL
),
q20100630_mc AS (
  SELECT customer_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rn
    FROM q20100630_cc) WHERE rn = 1
),
q20100630_cb AS (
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
  FROM q20100630_txn
  WHERE customer_id IS NOT NULL AND transaction_type IN ('sale', 'cancellation', 'free_item')
  GROUP BY customer_id
),
q20100630_customers AS (
  SELECT b.customer_id, c.country, first_purchase_date, last_purchase_date, order_count,
    sale_order_count, cancellation_order_count, item_count, gross_revenue, return_value,
    gross_revenue - return_value AS net_revenue, active_months,
    CASE WHEN sale_order_count > 0
         THEN CAST(gross_revenue - return_value AS DOUBLE) / sale_order_count END AS average_order_value
  FROM q20100630_cb b JOIN q20100630_mc c USING (customer_id)
),
q20100630_rfm AS (
  SELECT customer_id, CAST(date_diff('day', CAST(last_purchase_date AS DATE), DATE '2010-07-01') AS INTEGER) AS recency_days,
    sale_order_count AS frequency, net_revenue AS monetary
  FROM q20100630_customers WHERE sale_order_count > 0
),
q20100630_edges AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS me FROM q20100630_rfm
),
q20100630_scored AS (
  SELECT r.*,
    CAST(6 - (1 + len(list_filter(re, lambda e: e < recency_days))) AS INTEGER) AS r_score,
    CAST(CASE WHEN frequency <= 1 THEN 1 WHEN frequency <= 2 THEN 2 WHEN frequency <= 4 THEN 3 WHEN frequency <= 9 THEN 4 ELSE 5 END AS INTEGER) AS f_score,
    CAST(1 + len(list_filter(me, lambda e: e < CAST(monetary AS DOUBLE))) AS INTEGER) AS m_score
  FROM q20100630_rfm r, q20100630_edges
),
q20100630_seg AS (
  SELECT *, r_score + f_score + m_score AS rfm_score_sum,
    concat(r_score, f_score, m_score) AS rfm_score_code,
    CASE
      WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
      WHEN f_score >= 4 AND m_score >= 3 THEN 'Loyal Customers'
      WHEN r_score >= 4 AND f_score BETWEEN 2 AND 3 THEN 'Potential Loyalists'
      WHEN r_score >= 4 AND f_score = 1 THEN 'New Customers'
      WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
      WHEN r_score BETWEEN 2 AND 3 AND f_score <= 2 THEN 'About To Sleep'
      WHEN r_score = 1 AND f_score <= 2 THEN 'Hibernating'
      ELSE 'Need Attention' END AS segment
  FROM q20100630_scored
),
q20100930_txn AS (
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
  FROM invoice_lines WHERE invoice_ts <= TIMESTAMP '2010-09-30 00:00:00'
),
q20100930_cc AS (
  SELECT customer_id, country, count(*) AS n FROM q20100930_txn WHERE customer_id IS NOT NULL GROUP BY ALL
),
q20100930_mc AS (
  SELECT customer_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rn
    FROM q20100930_cc) WHERE rn = 1
),
q20100930_cb AS (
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
  FROM q20100930_txn
  WHERE customer_id IS NOT NULL AND transaction_type IN ('sale', 'cancellation', 'free_item')
  GROUP BY customer_id
),
q20100930_customers AS (
  SELECT b.customer_id, c.country, first_purchase_date, last_purchase_date, order_count,
    sale_order_count, cancellation_order_count, item_count, gross_revenue, return_value,
    gross_revenue - return_value AS net_revenue, active_months,
    CASE WHEN sale_order_count > 0
         THEN CAST(gross_revenue - return_value AS DOUBLE) / sale_order_count END AS average_order_value
  FROM q20100930_cb b JOIN q20100930_mc c USING (customer_id)
),
q20100930_rfm AS (
  SELECT customer_id, CAST(date_diff('day', CAST(last_purchase_date AS DATE), DATE '2010-10-01') AS INTEGER) AS recency_days,
    sale_order_count AS frequency, net_revenue AS monetary
  FROM q20100930_customers WHERE sale_order_count > 0
),
q20100930_edges AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS me FROM q20100930_rfm
),
q20100930_scored AS (
  SELECT r.*,
    CAST(6 - (1 + len(list_filter(re, lambda e: e < recency_days))) AS INTEGER) AS r_score,
    CAST(CASE WHEN frequency <= 1 THEN 1 WHEN frequency <= 2 THEN 2 WHEN frequency <= 4 THEN 3 WHEN frequency <= 9 THEN 4 ELSE 5 END AS INTEGER) AS f_score,
    CAST(1 + len(list_filter(me, lambda e: e < CAST(monetary AS DOUBLE))) AS INTEGER) AS m_score
  FROM q20100930_rfm r, q20100930_edges
),
q20100930_seg AS (
  SELECT *, r_score + f_score + m_score AS rfm_score_sum,
    concat(r_score, f_score, m_score) AS rfm_score_code,
    CASE
      WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
      WHEN f_score >= 4 AND m_score >= 3 THEN 'Loyal Customers'
      WHEN r_score >= 4 AND f_score BETWEEN 2 AND 3 THEN 'Potential Loyalists'
      WHEN r_score >= 4 AND f_score = 1 THEN 'New Customers'
      WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
      WHEN r_score BETWEEN 2 AND 3 AND f_score <= 2 THEN 'About To Sleep'
      WHEN r_score = 1 AND f_score <= 2 THEN 'Hibernating'
      ELSE 'Need Attention' END AS segment
  FROM q20100930_scored
),
q20101231_txn AS (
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
  FROM invoice_lines WHERE invoice_ts <= TIMESTAMP '2010-12-31 00:00:00'
),
q20101231_cc AS (
  SELECT customer_id, country, count(*) AS n FROM q20101231_txn WHERE customer_id IS NOT NULL GROUP BY ALL
),
q20101231_mc AS (
  SELECT customer_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rn
    FROM q20101231_cc) WHERE rn = 1
),
q20101231_cb AS (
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
  FROM q20101231_txn
  WHERE customer_id IS NOT NULL AND transaction_type IN ('sale', 'cancellation', 'free_item')
  GROUP BY customer_id
),
q20101231_customers AS (
  SELECT b.customer_id, c.country, first_purchase_date, last_purchase_date, order_count,
    sale_order_count, cancellation_order_count, item_count, gross_revenue, return_value,
    gross_revenue - return_value AS net_revenue, active_months,
    CASE WHEN sale_order_count > 0
         THEN CAST(gross_revenue - return_value AS DOUBLE) / sale_order_count END AS average_order_value
  FROM q20101231_cb b JOIN q20101231_mc c USING (customer_id)
),
q20101231_rfm AS (
  SELECT customer_id, CAST(date_diff('day', CAST(last_purchase_date AS DATE), DATE '2011-01-01') AS INTEGER) AS recency_days,
    sale_order_count AS frequency, net_revenue AS monetary
  FROM q20101231_customers WHERE sale_order_count > 0
),
q20101231_edges AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS me FROM q20101231_rfm
),
q20101231_scored AS (
  SELECT r.*,
    CAST(6 - (1 + len(list_filter(re, lambda e: e < recency_days))) AS INTEGER) AS r_score,
    CAST(CASE WHEN frequency <= 1 THEN 1 WHEN frequency <= 2 THEN 2 WHEN frequency <= 4 THEN 3 WHEN frequency <= 9 THEN 4 ELSE 5 END AS INTEGER) AS f_score,
    CAST(1 + len(list_filter(me, lambda e: e < CAST(monetary AS DOUBLE))) AS INTEGER) AS m_score
  FROM q20101231_rfm r, q20101231_edges
),
q20101231_seg AS (
  SELECT *, r_score + f_score + m_score AS rfm_score_sum,
    concat(r_score, f_score, m_score) AS rfm_score_code,
    CASE
      WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
      WHEN f_score >= 4 AND m_score >= 3 THEN 'Loyal Customers'
      WHEN r_score >= 4 AND f_score BETWEEN 2 AND 3 THEN 'Potential Loyalists'
      WHEN r_score >= 4 AND f_score = 1 THEN 'New Customers'
      WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
      WHEN r_score BETWEEN 2 AND 3 AND f_score <= 2 THEN 'About To Sleep'
      WHEN r_score = 1 AND f_score <= 2 THEN 'Hibernating'
      ELSE 'Need Attention' END AS segment
  FROM q20101231_scored
),
q20110331_txn AS (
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
  FROM invoice_lines WHERE invoice_ts <= TIMESTAMP '2011-03-31 00:00:00'
),
q20110331_cc AS (
  SELECT customer_id, country, count(*) AS n FROM q20110331_txn WHERE customer_id IS NOT NULL GROUP BY ALL
),
q20110331_mc AS (
  SELECT customer_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rn
    FROM q20110331_cc) WHERE rn = 1
),
q20110331_cb AS (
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
  FROM q20110331_txn
  WHERE customer_id IS NOT NULL AND transaction_type IN ('sale', 'cancellation', 'free_item')
  GROUP BY customer_id
),
q20110331_customers AS (
  SELECT b.customer_id, c.country, first_purchase_date, last_purchase_date, order_count,
    sale_order_count, cancellation_order_count, item_count, gross_revenue, return_value,
    gross_revenue - return_value AS net_revenue, active_months,
    CASE WHEN sale_order_count > 0
         THEN CAST(gross_revenue - return_value AS DOUBLE) / sale_order_count END AS average_order_value
  FROM q20110331_cb b JOIN q20110331_mc c USING (customer_id)
),
q20110331_rfm AS (
  SELECT customer_id, CAST(date_diff('day', CAST(last_purchase_date AS DATE), DATE '2011-04-01') AS INTEGER) AS recency_days,
    sale_order_count AS frequency, net_revenue AS monetary
  FROM q20110331_customers WHERE sale_order_count > 0
),
q20110331_edges AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS me FROM q20110331_rfm
),
q20110331_scored AS (
  SELECT r.*,
    CAST(6 - (1 + len(list_filter(re, lambda e: e < recency_days))) AS INTEGER) AS r_score,
    CAST(CASE WHEN frequency <= 1 THEN 1 WHEN frequency <= 2 THEN 2 WHEN frequency <= 4 THEN 3 WHEN frequency <= 9 THEN 4 ELSE 5 END AS INTEGER) AS f_score,
    CAST(1 + len(list_filter(me, lambda e: e < CAST(monetary AS DOUBLE))) AS INTEGER) AS m_score
  FROM q20110331_rfm r, q20110331_edges
),
q20110331_seg AS (
  SELECT *, r_score + f_score + m_score AS rfm_score_sum,
    concat(r_score, f_score, m_score) AS rfm_score_code,
    CASE
      WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
      WHEN f_score >= 4 AND m_score >= 3 THEN 'Loyal Customers'
      WHEN r_score >= 4 AND f_score BETWEEN 2 AND 3 THEN 'Potential Loyalists'
      WHEN r_score >= 4 AND f_score = 1 THEN 'New Customers'
      WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
      WHEN r_score BETWEEN 2 AND 3 AND f_score <= 2 THEN 'About To Sleep'
      WHEN r_score = 1 AND f_score <= 2 THEN 'Hibernating'
      ELSE 'Need Attention' END AS segment
  FROM q20110331_scored
),
q20110630_txn AS (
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
  FROM invoice_lines WHERE invoice_ts <= TIMESTAMP '2011-06-30 00:00:00'
),
q20110630_cc AS (
  SELECT customer_id, country, count(*) AS n FROM q20110630_txn WHERE customer_id IS NOT NULL GROUP BY ALL
),
q20110630_mc AS (
  SELECT customer_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rn
    FROM q20110630_cc) WHERE rn = 1
),
q20110630_cb AS (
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
  FROM q20110630_txn
  WHERE customer_id IS NOT NULL AND transaction_type IN ('sale', 'cancellation', 'free_item')
  GROUP BY customer_id
),
q20110630_customers AS (
  SELECT b.customer_id, c.country, first_purchase_date, last_purchase_date, order_count,
    sale_order_count, cancellation_order_count, item_count, gross_revenue, return_value,
    gross_revenue - return_value AS net_revenue, active_months,
    CASE WHEN sale_order_count > 0
         THEN CAST(gross_revenue - return_value AS DOUBLE) / sale_order_count END AS average_order_value
  FROM q20110630_cb b JOIN q20110630_mc c USING (customer_id)
),
q20110630_rfm AS (
  SELECT customer_id, CAST(date_diff('day', CAST(last_purchase_date AS DATE), DATE '2011-07-01') AS INTEGER) AS recency_days,
    sale_order_count AS frequency, net_revenue AS monetary
  FROM q20110630_customers WHERE sale_order_count > 0
),
q20110630_edges AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS me FROM q20110630_rfm
),
q20110630_scored AS (
  SELECT r.*,
    CAST(6 - (1 + len(list_filter(re, lambda e: e < recency_days))) AS INTEGER) AS r_score,
    CAST(CASE WHEN frequency <= 1 THEN 1 WHEN frequency <= 2 THEN 2 WHEN frequency <= 4 THEN 3 WHEN frequency <= 9 THEN 4 ELSE 5 END AS INTEGER) AS f_score,
    CAST(1 + len(list_filter(me, lambda e: e < CAST(monetary AS DOUBLE))) AS INTEGER) AS m_score
  FROM q20110630_rfm r, q20110630_edges
),
q20110630_seg AS (
  SELECT *, r_score + f_score + m_score AS rfm_score_sum,
    concat(r_score, f_score, m_score) AS rfm_score_code,
    CASE
      WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
      WHEN f_score >= 4 AND m_score >= 3 THEN 'Loyal Customers'
      WHEN r_score >= 4 AND f_score BETWEEN 2 AND 3 THEN 'Potential Loyalists'
      WHEN r_score >= 4 AND f_score = 1 THEN 'New Customers'
      WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
      WHEN r_score BETWEEN 2 AND 3 AND f_score <= 2 THEN 'About To Sleep'
      WHEN r_score = 1 AND f_score <= 2 THEN 'Hibernating'
      ELSE 'Need Attention' END AS segment
  FROM q20110630_scored
),
q20110930_txn AS (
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
  FROM invoice_lines WHERE invoice_ts <= TIMESTAMP '2011-09-30 00:00:00'
),
q20110930_cc AS (
  SELECT customer_id, country, count(*) AS n FROM q20110930_txn WHERE customer_id IS NOT NULL GROUP BY ALL
),
q20110930_mc AS (
  SELECT customer_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rn
    FROM q20110930_cc) WHERE rn = 1
),
q20110930_cb AS (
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
  FROM q20110930_txn
  WHERE customer_id IS NOT NULL AND transaction_type IN ('sale', 'cancellation', 'free_item')
  GROUP BY customer_id
),
q20110930_customers AS (
  SELECT b.customer_id, c.country, first_purchase_date, last_purchase_date, order_count,
    sale_order_count, cancellation_order_count, item_count, gross_revenue, return_value,
    gross_revenue - return_value AS net_revenue, active_months,
    CASE WHEN sale_order_count > 0
         THEN CAST(gross_revenue - return_value AS DOUBLE) / sale_order_count END AS average_order_value
  FROM q20110930_cb b JOIN q20110930_mc c USING (customer_id)
),
q20110930_rfm AS (
  SELECT customer_id, CAST(date_diff('day', CAST(last_purchase_date AS DATE), DATE '2011-10-01') AS INTEGER) AS recency_days,
    sale_order_count AS frequency, net_revenue AS monetary
  FROM q20110930_customers WHERE sale_order_count > 0
),
q20110930_edges AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS me FROM q20110930_rfm
),
q20110930_scored AS (
  SELECT r.*,
    CAST(6 - (1 + len(list_filter(re, lambda e: e < recency_days))) AS INTEGER) AS r_score,
    CAST(CASE WHEN frequency <= 1 THEN 1 WHEN frequency <= 2 THEN 2 WHEN frequency <= 4 THEN 3 WHEN frequency <= 9 THEN 4 ELSE 5 END AS INTEGER) AS f_score,
    CAST(1 + len(list_filter(me, lambda e: e < CAST(monetary AS DOUBLE))) AS INTEGER) AS m_score
  FROM q20110930_rfm r, q20110930_edges
),
q20110930_seg AS (
  SELECT *, r_score + f_score + m_score AS rfm_score_sum,
    concat(r_score, f_score, m_score) AS rfm_score_code,
    CASE
      WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
      WHEN f_score >= 4 AND m_score >= 3 THEN 'Loyal Customers'
      WHEN r_score >= 4 AND f_score BETWEEN 2 AND 3 THEN 'Potential Loyalists'
      WHEN r_score >= 4 AND f_score = 1 THEN 'New Customers'
      WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
      WHEN r_score BETWEEN 2 AND 3 AND f_score <= 2 THEN 'About To Sleep'
      WHEN r_score = 1 AND f_score <= 2 THEN 'Hibernating'
      ELSE 'Need Attention' END AS segment
  FROM q20110930_scored
)
SELECT DATE '2010-03-31' AS cutoff_date, customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, segment FROM q20100331_seg
UNION ALL
SELECT DATE '2010-06-30' AS cutoff_date, customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, segment FROM q20100630_seg
UNION ALL
SELECT DATE '2010-09-30' AS cutoff_date, customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, segment FROM q20100930_seg
UNION ALL
SELECT DATE '2010-12-31' AS cutoff_date, customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, segment FROM q20101231_seg
UNION ALL
SELECT DATE '2011-03-31' AS cutoff_date, customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, segment FROM q20110331_seg
UNION ALL
SELECT DATE '2011-06-30' AS cutoff_date, customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, segment FROM q20110630_seg
UNION ALL
SELECT DATE '2011-09-30' AS cutoff_date, customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, segment FROM q20110930_seg
