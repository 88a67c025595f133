-- Rows whose key is NULL or held by more than one row, per table.
SELECT "Table", "Column", 'Primary Key Check' AS "Check", CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS Status,
       CAST(n AS BIGINT) AS Violations
FROM (
SELECT 'Customer' AS "Table", 'CustomerID' AS "Column",
       (SELECT COUNT(*) FROM bank_customer WHERE CustomerID IS NULL)
       + (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM bank_customer WHERE CustomerID IS NOT NULL
                                           GROUP BY CustomerID HAVING COUNT(*) > 1)) AS n
UNION ALL
SELECT 'BankAccount' AS "Table", 'AccountID' AS "Column",
       (SELECT COUNT(*) FROM bank_account WHERE AccountID IS NULL)
       + (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM bank_account WHERE AccountID IS NOT NULL
                                           GROUP BY AccountID HAVING COUNT(*) > 1)) AS n
UNION ALL
SELECT 'Card' AS "Table", 'CardID' AS "Column",
       (SELECT COUNT(*) FROM card WHERE CardID IS NULL)
       + (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM card WHERE CardID IS NOT NULL
                                           GROUP BY CardID HAVING COUNT(*) > 1)) AS n
UNION ALL
SELECT 'Merchant' AS "Table", 'MerchantID' AS "Column",
       (SELECT COUNT(*) FROM merchant WHERE MerchantID IS NULL)
       + (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM merchant WHERE MerchantID IS NOT NULL
                                           GROUP BY MerchantID HAVING COUNT(*) > 1)) AS n
UNION ALL
SELECT 'Device' AS "Table", 'DeviceID' AS "Column",
       (SELECT COUNT(*) FROM device WHERE DeviceID IS NULL)
       + (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM device WHERE DeviceID IS NOT NULL
                                           GROUP BY DeviceID HAVING COUNT(*) > 1)) AS n
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'AuthLogID' AS "Column",
       (SELECT COUNT(*) FROM auth_log WHERE AuthLogID IS NULL)
       + (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM auth_log WHERE AuthLogID IS NOT NULL
                                           GROUP BY AuthLogID HAVING COUNT(*) > 1)) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'TransactionID' AS "Column",
       (SELECT COUNT(*) FROM payment WHERE TransactionID IS NULL)
       + (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM payment WHERE TransactionID IS NOT NULL
                                           GROUP BY TransactionID HAVING COUNT(*) > 1)) AS n
UNION ALL
SELECT 'FraudAlert' AS "Table", 'AlertID' AS "Column",
       (SELECT COUNT(*) FROM fraud_alert WHERE AlertID IS NULL)
       + (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM fraud_alert WHERE AlertID IS NOT NULL
                                           GROUP BY AlertID HAVING COUNT(*) > 1)) AS n
)
