-- The sales to known customers.
SELECT * FROM {{ operators.sales }} WHERE customer_id IS NOT NULL
