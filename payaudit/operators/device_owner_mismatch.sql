-- Payments from a device owned by someone other than the paying account's owner.
SELECT p.TransactionID, a.CustomerID AS AccountOwner, p.DeviceID, d.CustomerID AS DeviceOwner
FROM payment p
JOIN bank_account a ON p.AccountID = a.AccountID
JOIN device d ON p.DeviceID = d.DeviceID
WHERE a.CustomerID IS NULL OR d.CustomerID IS NULL OR a.CustomerID <> d.CustomerID
