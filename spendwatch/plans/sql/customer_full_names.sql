-- Full names of the current customers; null when either part is null.
SELECT customer_id, first_name || ' ' || last_name AS full_name FROM current_rows
