SELECT * EXCLUDE (file_name, line_no) FROM {{ operators.csv_fields }}
