WITH a AS (SELECT 1)
SELECT * FROM invoice_lines WHERE price < 0
