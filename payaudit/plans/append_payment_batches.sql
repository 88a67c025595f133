-- Every stored payment row once, with its batch day.
SELECT *, CAST(TransactionDate AS DATE) AS BatchDate FROM payment
