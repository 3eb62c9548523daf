-- Text bronze, typed.
WITH text_lines AS (SELECT * FROM bronze_lines)
SELECT * FROM {{ operators.typed_text }}
