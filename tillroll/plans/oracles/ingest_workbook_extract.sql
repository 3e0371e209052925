WITH parsed AS (
  SELECT line_no,
    CASE WHEN invoice = 'nan' THEN NULL ELSE invoice END AS invoice,
    CASE WHEN stock_code = 'nan' THEN NULL ELSE stock_code END AS stock_code,
    CASE WHEN description = 'nan' THEN NULL ELSE description END AS description,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS BIGINT) END AS quantity,
    CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
         THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoice_ts,
    CASE WHEN regexp_full_match(price, '-?[0-9]+([.][0-9]{1,3})?') THEN TRY_CAST(price AS DECIMAL(18, 3)) END AS price,
    customer_id IS NULL OR customer_id = 'nan' AS cust_missing,
    CASE WHEN regexp_full_match(customer_id, '[0-9]+([.]0)?')
         THEN TRY_CAST(regexp_replace(customer_id, '[.]0$', '') AS BIGINT) END AS customer_id,
    CASE WHEN country = 'nan' THEN NULL ELSE country END AS country,
    regexp_replace(sheet, '^Year ', '') AS source
  FROM sheet_rows)
SELECT line_no, invoice, stock_code, description, quantity, invoice_ts, price,
  CASE WHEN cust_missing THEN NULL ELSE customer_id END AS customer_id, country, source
FROM parsed
WHERE quantity IS NOT NULL AND invoice_ts IS NOT NULL AND price IS NOT NULL
  AND (cust_missing OR customer_id IS NOT NULL)
