-- Consecutive keys after 0, by date (NULL first) then key, one per distinct TransactionID.
SELECT TransactionID, ROW_NUMBER() OVER (ORDER BY TransactionDate ASC NULLS FIRST, TransactionID) AS NewID
FROM (SELECT DISTINCT TransactionID, TransactionDate FROM payment)
