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
edges AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS me FROM rfm
),
scored AS (
  SELECT r.*,
    CAST(6 - (1 + len(list_filter(re, lambda e: e < recency_days))) AS INTEGER) AS r_score,
    CAST(CASE WHEN frequency <= 1 THEN 1 WHEN frequency <= 2 THEN 2 WHEN frequency <= 4 THEN 3 WHEN frequency <= 9 THEN 4 ELSE 5 END AS INTEGER) AS f_score,
    CAST(1 + len(list_filter(me, lambda e: e < CAST(monetary AS DOUBLE))) AS INTEGER) AS m_score
  FROM rfm r, edges
),
seg AS (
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
  FROM scored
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
),
sc_base AS (
  SELECT customer_id, CAST(frequency_cal AS DOUBLE) AS x, CAST(recency_cal AS DOUBLE) AS tx,
    CAST(T_cal AS DOUBLE) AS tt, monetary_value_cal AS m,
    162 / (92.189 + CAST(T_cal AS DOUBLE) + 162) AS z
  FROM cal
),
sc_factors AS (
  SELECT customer_id, k,
    (0.3111 + 4.4387 - 1 - 0.7326 + k) * (0.3111 - 1 + k)
      / ((0.3111 + 4.4387 - 1 + x + k) * (k + 1)) * z AS f
  FROM sc_base, range(0, 400) r(k)
),
sc_terms AS (
  SELECT customer_id, k,
    exp(coalesce(sum(ln(abs(f))) OVER w, 0)) *
      CASE WHEN coalesce(sum(CASE WHEN f < 0 THEN 1 ELSE 0 END) OVER w, 0) % 2 = 1 THEN -1 ELSE 1 END AS term
  FROM sc_factors
  WINDOW w AS (PARTITION BY customer_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
sc_series AS (SELECT customer_id, sum(term) AS hyp FROM sc_terms GROUP BY customer_id),
scored_clv AS (
  SELECT b.customer_id, b.x, b.m,
    CASE WHEN b.x > 0 THEN 1 / (1 + 0.3111 / (4.4387 + b.x - 1)
      * power((92.189 + b.tt) / (92.189 + b.tx), 0.7326 + b.x)) ELSE 1.0 END AS prob_alive,
    CASE WHEN b.x > 0 THEN 2.6731 * (400.2779 + b.x * b.m) / (2.6731 * b.x + 3.7755 - 1) END
      AS predicted_avg_value_ggf,
    b.z, s.hyp
  FROM sc_base b JOIN sc_series s USING (customer_id)
),
sc_scored AS (
  SELECT customer_id, prob_alive,
    prob_alive * (0.3111 + 4.4387 + x - 1) / (0.3111 - 1)
      * (1 - power(1 - z, 0.3111 - 1) * hyp) AS predicted_purchases_bgnbd,
    predicted_avg_value_ggf, x, m
  FROM scored_clv
),
pinned AS (
  SELECT customer_id, prob_alive, predicted_purchases_bgnbd, predicted_avg_value_ggf,
    CASE WHEN x > 0 THEN predicted_purchases_bgnbd * predicted_avg_value_ggf END AS predicted_clv_bgnbd_ggf,
    m AS monetary_value_cal
  FROM sc_scored
),
comb AS (
  SELECT s.customer_id, s.country, s.recency_days, s.frequency, s.monetary, s.r_score, s.f_score,
    s.m_score, s.rfm_score_sum, s.segment, p.predicted_purchases_bgnbd, p.prob_alive,
    p.monetary_value_cal, p.predicted_clv_bgnbd_ggf,
    CASE WHEN p.customer_id IS NULL THEN 'no_prediction'
         WHEN p.predicted_clv_bgnbd_ggf IS NOT NULL THEN 'full_bgnbd_gammagamma'
         ELSE 'approximated_single_purchase' END AS clv_coverage,
    CASE WHEN p.customer_id IS NULL THEN NULL
         WHEN p.predicted_clv_bgnbd_ggf IS NOT NULL THEN p.predicted_clv_bgnbd_ggf
         ELSE p.predicted_purchases_bgnbd * p.monetary_value_cal END AS predicted_clv_final
  FROM seg s LEFT JOIN pinned p USING (customer_id)
),
rcap AS (SELECT quantile_cont(predicted_clv_final, 0.99) AS cap FROM comb),
risk AS (
  SELECT comb.*, segment IN ('At Risk', 'About To Sleep', 'Hibernating', 'Need Attention') AS is_at_risk,
    CASE WHEN predicted_clv_final IS NULL THEN NULL WHEN predicted_clv_final > cap THEN cap
         ELSE predicted_clv_final END AS clv_winsorized, cap
  FROM comb, rcap
),
thr AS (SELECT quantile_cont(clv_winsorized, 0.75) AS t FROM risk WHERE is_at_risk AND clv_winsorized IS NOT NULL),
aud AS (
  SELECT 'A_target_everyone' AS strategy, customer_id, segment, is_at_risk, clv_winsorized FROM risk
  UNION ALL SELECT 'B_target_all_at_risk', customer_id, segment, is_at_risk, clv_winsorized FROM risk WHERE is_at_risk
  UNION ALL SELECT 'C_target_high_value_at_risk', customer_id, segment, is_at_risk, clv_winsorized
    FROM risk, thr WHERE is_at_risk AND clv_winsorized >= t
)
SELECT * FROM aud
