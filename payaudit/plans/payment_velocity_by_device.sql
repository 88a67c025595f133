WITH paid AS (SELECT DISTINCT TransactionID, DeviceID, AccountID, TransactionDate FROM payment
              WHERE DeviceID IS NOT NULL AND TransactionDate IS NOT NULL)
SELECT e.DeviceID, e.TransactionDate AS WindowEnd, COUNT(*) AS Payments, COUNT(DISTINCT p.AccountID) AS Accounts,
       COUNT(DISTINCT p.AccountID) >= 2 AS Burst
FROM (SELECT DISTINCT DeviceID, TransactionDate FROM paid) e
JOIN paid p ON p.DeviceID = e.DeviceID AND p.TransactionDate <= e.TransactionDate
           AND p.TransactionDate > e.TransactionDate - INTERVAL 1 HOUR
GROUP BY 1, 2
