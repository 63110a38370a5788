-- The holder table with the threshold of every holder named 'Drogri' raised by one.
SELECT id, first_name, last_name, dob, email,
       CASE WHEN first_name = 'Drogri' THEN avg_credit_spend + 1 ELSE avg_credit_spend END AS avg_credit_spend,
       tier, credit_limit, notes
FROM holders_t0
