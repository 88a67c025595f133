-- The merged table: one row per TransactionID with its stored values.
SELECT DISTINCT * FROM payment
