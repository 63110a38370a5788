-- Holder rows whose first name is exactly 'Drogri'.
SELECT * FROM holders_t0 WHERE first_name = 'Drogri'
