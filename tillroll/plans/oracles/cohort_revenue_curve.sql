-- Revenue of each first-purchase cohort by month since the first purchase.
WITH typed AS (
    SELECT *, quantity * price AS line_value, date_trunc('month', invoice_ts)::DATE AS line_month,
        CASE WHEN stock_code IN ('B', 'POST', 'DOT', 'C2', 'D', 'S', 'BANK CHARGES', 'ADJUST', 'ADJUST2',
                                 'AMAZONFEE', 'CRUK', 'TEST001', 'TEST002') THEN 'other'
             WHEN invoice LIKE 'C%' THEN 'cancellation'
             WHEN quantity > 0 AND price > 0 THEN 'sale' ELSE 'other' END AS kind
    FROM invoice_lines
),
bounds AS (SELECT min(line_month) AS first_month, max(line_month) AS last_month FROM typed),
cohorts AS (
    SELECT customer_id, min(line_month) AS cohort_month FROM typed
    WHERE kind = 'sale' AND customer_id IS NOT NULL GROUP BY customer_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
grid AS (
    SELECT cohort_month, cohort_size, first_month,
        unnest(range(0, datediff('month', cohort_month, last_month) + 1)) AS month_offset
    FROM sizes, bounds
),
active AS (
    SELECT cohort_month, datediff('month', cohort_month, line_month) AS month_offset,
        count(DISTINCT customer_id) AS n
    FROM typed JOIN cohorts USING (customer_id) WHERE kind = 'sale' GROUP BY 1, 2
),
revenue AS (
    SELECT cohort_month, greatest(0, datediff('month', cohort_month, line_month)) AS month_offset,
        sum(line_value) AS net
    FROM typed JOIN cohorts USING (customer_id) WHERE kind <> 'other' GROUP BY 1, 2
),
cells AS (
    SELECT cohort_month, month_offset, cohort_size, first_month, coalesce(n, 0) AS active_customers,
        coalesce(net, 0) AS net_revenue
    FROM grid LEFT JOIN active USING (cohort_month, month_offset)
    LEFT JOIN revenue USING (cohort_month, month_offset)
)
SELECT cohort_month, month_offset, cohort_size, active_customers, net_revenue,
    sum(net_revenue) OVER so_far AS cumulative_revenue,
    (sum(net_revenue) OVER so_far)::DOUBLE / cohort_size AS cumulative_per_customer,
    CASE WHEN active_customers > 0 THEN net_revenue::DOUBLE / active_customers END AS revenue_per_active,
    cohort_month = first_month AS left_censored
FROM cells
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY month_offset)
