SELECT * FROM {{ operators.csv_fields }}
