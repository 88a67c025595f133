-- One row per TransactionID (repeated rows are full copies).
SELECT DISTINCT * FROM payment
