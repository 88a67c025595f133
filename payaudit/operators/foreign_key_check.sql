-- Child rows whose non-NULL key names no parent, per declared reference.
SELECT "Table", "Column", 'Foreign Key Integrity' AS "Check", CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS Status,
       CAST(n AS VARCHAR) || ' invalid foreign keys found' AS Details, CAST(n AS BIGINT) AS Violations
FROM (
SELECT 'BankAccount' AS "Table", 'CustomerID' AS "Column",
       (SELECT COUNT(*) FROM bank_account c WHERE c.CustomerID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM bank_customer p WHERE p.CustomerID = c.CustomerID)) AS n
UNION ALL
SELECT 'Card' AS "Table", 'AccountID' AS "Column",
       (SELECT COUNT(*) FROM card c WHERE c.AccountID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM bank_account p WHERE p.AccountID = c.AccountID)) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'AccountID' AS "Column",
       (SELECT COUNT(*) FROM payment c WHERE c.AccountID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM bank_account p WHERE p.AccountID = c.AccountID)) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'CardID' AS "Column",
       (SELECT COUNT(*) FROM payment c WHERE c.CardID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM card p WHERE p.CardID = c.CardID)) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'MerchantID' AS "Column",
       (SELECT COUNT(*) FROM payment c WHERE c.MerchantID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM merchant p WHERE p.MerchantID = c.MerchantID)) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'DeviceID' AS "Column",
       (SELECT COUNT(*) FROM payment c WHERE c.DeviceID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM device p WHERE p.DeviceID = c.DeviceID)) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'AuthLogID' AS "Column",
       (SELECT COUNT(*) FROM payment c WHERE c.AuthLogID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM auth_log p WHERE p.AuthLogID = c.AuthLogID)) AS n
UNION ALL
SELECT 'Device' AS "Table", 'CustomerID' AS "Column",
       (SELECT COUNT(*) FROM device c WHERE c.CustomerID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM bank_customer p WHERE p.CustomerID = c.CustomerID)) AS n
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'CustomerID' AS "Column",
       (SELECT COUNT(*) FROM auth_log c WHERE c.CustomerID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM bank_customer p WHERE p.CustomerID = c.CustomerID)) AS n
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'DeviceID' AS "Column",
       (SELECT COUNT(*) FROM auth_log c WHERE c.DeviceID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM device p WHERE p.DeviceID = c.DeviceID)) AS n
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'TransactionID' AS "Column",
       (SELECT COUNT(*) FROM auth_log c WHERE c.TransactionID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.TransactionID = c.TransactionID)) AS n
UNION ALL
SELECT 'FraudAlert' AS "Table", 'CustomerID' AS "Column",
       (SELECT COUNT(*) FROM fraud_alert c WHERE c.CustomerID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM bank_customer p WHERE p.CustomerID = c.CustomerID)) AS n
UNION ALL
SELECT 'FraudAlert' AS "Table", 'TransactionID' AS "Column",
       (SELECT COUNT(*) FROM fraud_alert c WHERE c.TransactionID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.TransactionID = c.TransactionID)) AS n
UNION ALL
SELECT 'FraudAlert' AS "Table", 'DeviceID' AS "Column",
       (SELECT COUNT(*) FROM fraud_alert c WHERE c.DeviceID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM device p WHERE p.DeviceID = c.DeviceID)) AS n
UNION ALL
SELECT 'FraudAlert' AS "Table", 'AuthLogID' AS "Column",
       (SELECT COUNT(*) FROM fraud_alert c WHERE c.AuthLogID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM auth_log p WHERE p.AuthLogID = c.AuthLogID)) AS n
)
