WITH patterns AS (
    SELECT '(?:,(?:"(?:[^"]|"")*"|[^",][^,]*|))' AS field,
        field || '{8}' AS complete, field || '*,"(?:[^"]|"")*' AS unclosed
), fragments AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS fragment,
        line_no - row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS unbroken
    FROM csv_lines
    WHERE line_no <> 1
        AND NOT regexp_full_match(',' || fragment, '(?:,(?:"(?:[^"]|"")*"|[^",][^,]*|)){8}')
), grown AS (
    SELECT head.file_name, head.line_no AS first_line, part.line_no AS last_line,
        head.ingest_date, string_agg(part.fragment, chr(10)) OVER so_far AS line
    FROM fragments AS head
    JOIN fragments AS part ON part.file_name = head.file_name
        AND part.unbroken = head.unbroken AND part.line_no >= head.line_no
    WHERE regexp_full_match(',' || head.fragment, (SELECT unclosed FROM patterns))
    WINDOW so_far AS (PARTITION BY head.file_name, head.line_no ORDER BY part.line_no)
    QUALIFY count(*) OVER so_far = last_line - first_line + 1
), records AS (
    SELECT * FROM grown
    WHERE NOT regexp_full_match(',' || line, (SELECT unclosed FROM patterns))
    QUALIFY last_line = min(last_line) OVER (PARTITION BY file_name, first_line)
        AND regexp_full_match(',' || line, (SELECT complete FROM patterns))
)
SELECT * FROM {{ operators.split_records }}
