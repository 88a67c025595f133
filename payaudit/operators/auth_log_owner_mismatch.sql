-- Payments authenticated by another customer's log (copies of a log counted once).
SELECT p.TransactionID, a.CustomerID AS AccountOwner, p.AuthLogID, l.CustomerID AS LogOwner
FROM payment p
JOIN bank_account a ON p.AccountID = a.AccountID
JOIN (SELECT DISTINCT AuthLogID, CustomerID FROM auth_log) l ON p.AuthLogID = l.AuthLogID
WHERE a.CustomerID IS NULL OR l.CustomerID IS NULL OR a.CustomerID <> l.CustomerID
