-- Per customer and day: payments, amount and strongly authenticated payments.
SELECT a.CustomerID, CAST(p.TransactionDate AS DATE) AS Day, COUNT(*) AS Payments, SUM(p.Amount) AS TotalAmount,
       COUNT(*) FILTER (WHERE l.AuthType IN ('OTP', 'Biometric')) AS StrongAuthPayments
FROM payment p
JOIN bank_account a ON p.AccountID = a.AccountID
LEFT JOIN (SELECT DISTINCT AuthLogID, AuthType FROM auth_log) l ON p.AuthLogID = l.AuthLogID
WHERE a.CustomerID IS NOT NULL
GROUP BY a.CustomerID, CAST(p.TransactionDate AS DATE)
