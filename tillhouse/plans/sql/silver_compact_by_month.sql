SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS sale_month FROM silver_lines
