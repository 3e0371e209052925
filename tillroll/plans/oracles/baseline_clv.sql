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
cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', first_purchase_date) AS DATE) AS cohort_month
  FROM customers WHERE first_purchase_date IS NOT NULL
),
activity AS (
  SELECT m.customer_id, m.activity_month, c.cohort_month,
    CAST(12 * (year(m.activity_month) - year(c.cohort_month))
         + month(m.activity_month) - month(c.cohort_month) AS INTEGER) AS month_offset
  FROM (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS activity_month
        FROM txn WHERE transaction_type = 'sale' AND customer_id IS NOT NULL) m
  JOIN cohorts c USING (customer_id)
),
pop AS (
  SELECT t.* FROM txn t JOIN cohorts c USING (customer_id)
  WHERE t.transaction_type = 'sale' AND c.cohort_month <> DATE '2009-12-01'
),
daily AS (
  SELECT customer_id, CAST(invoice_ts AS DATE) AS d,
    CASE WHEN invoice_ts <= TIMESTAMP '2011-06-30 00:00:00' THEN 'cal' ELSE 'hold' END AS period,
    sum(line_value) AS v, count(*) AS nl
  FROM pop WHERE invoice_ts <= TIMESTAMP '2011-12-09 00:00:00' GROUP BY ALL
),
per AS (
  SELECT customer_id,
    count(*) FILTER (WHERE period = 'cal') AS days,
    min(d) FILTER (WHERE period = 'cal') AS first_d,
    max(d) FILTER (WHERE period = 'cal') AS last_d,
    sum(v) FILTER (WHERE period = 'cal') AS cal_sum,
    arg_min(v, d) FILTER (WHERE period = 'cal') AS first_v,
    count(*) FILTER (WHERE period = 'hold') AS hold_days,
    sum(v) FILTER (WHERE period = 'hold') AS hold_sum,
    sum(nl) FILTER (WHERE period = 'hold') AS hold_lines
  FROM daily GROUP BY customer_id
),
cal AS (
  SELECT customer_id, days - 1 AS frequency_cal,
    date_diff('day', first_d, last_d) AS recency_cal,
    date_diff('day', first_d, DATE '2011-06-30') AS T_cal,
    CASE WHEN days > 1 THEN CAST(cal_sum - first_v AS DOUBLE) / (days - 1) ELSE 0.0 END AS monetary_value_cal,
    hold_days AS frequency_holdout,
    CASE WHEN hold_lines > 0 THEN CAST(hold_sum AS DOUBLE) / hold_lines ELSE 0.0 END AS monetary_value_holdout,
    162 AS duration_holdout
  FROM per WHERE days > 0
)
SELECT customer_id, CASE WHEN frequency_cal <> 0 AND T_cal <> 0
  THEN CAST(frequency_cal AS DOUBLE) / T_cal * 162 * monetary_value_cal END AS baseline_clv FROM cal
