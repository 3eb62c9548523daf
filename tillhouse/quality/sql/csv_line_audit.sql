-- With a comma put before the line, every well-formed field is a comma and what follows it.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS line FROM csv_lines
), classified AS (
    SELECT *, CASE
        WHEN line_no = 1 THEN 'header'
        WHEN regexp_full_match(line, '\s*') THEN 'blank'
        WHEN NOT regexp_full_match(',' || line, '(?:,(?:"(?:[^"]|"")*"|[^",][^,]*|))+')
            THEN 'bad_quote'
        ELSE ['short', 'good', 'long'][2 + sign(
            len(regexp_extract_all(',' || line, ',(?:"(?:[^"]|"")*"|[^,]*)')) - 8)]
    END AS line_class
    FROM lines
)
SELECT file_name,
    bool_or(line_no = 1 AND line =
        'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country'
    ) AS header_ok,
    count(*) FILTER (line_class = 'blank') AS blank_lines,
    count(*) FILTER (line_class = 'bad_quote') AS bad_quote_lines,
    count(*) FILTER (line_class = 'short') AS short_lines,
    count(*) FILTER (line_class = 'long') AS long_lines,
    count(*) FILTER (line_class = 'good') AS good_lines
FROM classified GROUP BY file_name
