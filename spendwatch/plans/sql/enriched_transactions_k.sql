-- Enriched queued transactions with their seven published columns.
SELECT userid, credit_card_number, amount, transaction_timestamp, full_name, avg_credit_spend, email
FROM enriched
