-- NULL count of every required column.
SELECT "Table", "Column", 'Null Check' AS "Check", CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS Status,
       CAST(n AS VARCHAR) || ' null values found' AS Details, CAST(n AS BIGINT) AS Violations
FROM (
SELECT 'Customer' AS "Table", 'CustomerID' AS "Column", (SELECT COUNT(*) FROM bank_customer WHERE CustomerID IS NULL) AS n
UNION ALL
SELECT 'Customer' AS "Table", 'FirstName' AS "Column", (SELECT COUNT(*) FROM bank_customer WHERE FirstName IS NULL) AS n
UNION ALL
SELECT 'Customer' AS "Table", 'LastName' AS "Column", (SELECT COUNT(*) FROM bank_customer WHERE LastName IS NULL) AS n
UNION ALL
SELECT 'Customer' AS "Table", 'Email' AS "Column", (SELECT COUNT(*) FROM bank_customer WHERE Email IS NULL) AS n
UNION ALL
SELECT 'Customer' AS "Table", 'CCCD_Passport' AS "Column", (SELECT COUNT(*) FROM bank_customer WHERE CCCD_Passport IS NULL) AS n
UNION ALL
SELECT 'Customer' AS "Table", 'DateOfBirth' AS "Column", (SELECT COUNT(*) FROM bank_customer WHERE DateOfBirth IS NULL) AS n
UNION ALL
SELECT 'Customer' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM bank_customer WHERE Status IS NULL) AS n
UNION ALL
SELECT 'BankAccount' AS "Table", 'AccountID' AS "Column", (SELECT COUNT(*) FROM bank_account WHERE AccountID IS NULL) AS n
UNION ALL
SELECT 'BankAccount' AS "Table", 'CustomerID' AS "Column", (SELECT COUNT(*) FROM bank_account WHERE CustomerID IS NULL) AS n
UNION ALL
SELECT 'BankAccount' AS "Table", 'AccountType' AS "Column", (SELECT COUNT(*) FROM bank_account WHERE AccountType IS NULL) AS n
UNION ALL
SELECT 'BankAccount' AS "Table", 'AccountNumber' AS "Column", (SELECT COUNT(*) FROM bank_account WHERE AccountNumber IS NULL) AS n
UNION ALL
SELECT 'BankAccount' AS "Table", 'Balance' AS "Column", (SELECT COUNT(*) FROM bank_account WHERE Balance IS NULL) AS n
UNION ALL
SELECT 'BankAccount' AS "Table", 'OpenDate' AS "Column", (SELECT COUNT(*) FROM bank_account WHERE OpenDate IS NULL) AS n
UNION ALL
SELECT 'BankAccount' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM bank_account WHERE Status IS NULL) AS n
UNION ALL
SELECT 'Card' AS "Table", 'AccountID' AS "Column", (SELECT COUNT(*) FROM card WHERE AccountID IS NULL) AS n
UNION ALL
SELECT 'Card' AS "Table", 'CardNumber' AS "Column", (SELECT COUNT(*) FROM card WHERE CardNumber IS NULL) AS n
UNION ALL
SELECT 'Card' AS "Table", 'CardType' AS "Column", (SELECT COUNT(*) FROM card WHERE CardType IS NULL) AS n
UNION ALL
SELECT 'Card' AS "Table", 'ExpiryDate' AS "Column", (SELECT COUNT(*) FROM card WHERE ExpiryDate IS NULL) AS n
UNION ALL
SELECT 'Card' AS "Table", 'CVV' AS "Column", (SELECT COUNT(*) FROM card WHERE CVV IS NULL) AS n
UNION ALL
SELECT 'Card' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM card WHERE Status IS NULL) AS n
UNION ALL
SELECT 'Merchant' AS "Table", 'MerchantID' AS "Column", (SELECT COUNT(*) FROM merchant WHERE MerchantID IS NULL) AS n
UNION ALL
SELECT 'Merchant' AS "Table", 'MerchantName' AS "Column", (SELECT COUNT(*) FROM merchant WHERE MerchantName IS NULL) AS n
UNION ALL
SELECT 'Merchant' AS "Table", 'RiskScore' AS "Column", (SELECT COUNT(*) FROM merchant WHERE RiskScore IS NULL) AS n
UNION ALL
SELECT 'Device' AS "Table", 'CustomerID' AS "Column", (SELECT COUNT(*) FROM device WHERE CustomerID IS NULL) AS n
UNION ALL
SELECT 'Device' AS "Table", 'DeviceType' AS "Column", (SELECT COUNT(*) FROM device WHERE DeviceType IS NULL) AS n
UNION ALL
SELECT 'Device' AS "Table", 'DeviceFingerprint' AS "Column", (SELECT COUNT(*) FROM device WHERE DeviceFingerprint IS NULL) AS n
UNION ALL
SELECT 'Device' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM device WHERE Status IS NULL) AS n
UNION ALL
SELECT 'Device' AS "Table", 'RiskTag' AS "Column", (SELECT COUNT(*) FROM device WHERE RiskTag IS NULL) AS n
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'CustomerID' AS "Column", (SELECT COUNT(*) FROM auth_log WHERE CustomerID IS NULL) AS n
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'AuthType' AS "Column", (SELECT COUNT(*) FROM auth_log WHERE AuthType IS NULL) AS n
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'AuthDate' AS "Column", (SELECT COUNT(*) FROM auth_log WHERE AuthDate IS NULL) AS n
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM auth_log WHERE Status IS NULL) AS n
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'RiskTag' AS "Column", (SELECT COUNT(*) FROM auth_log WHERE RiskTag IS NULL) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'AccountID' AS "Column", (SELECT COUNT(*) FROM payment WHERE AccountID IS NULL) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'MerchantID' AS "Column", (SELECT COUNT(*) FROM payment WHERE MerchantID IS NULL) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'Amount' AS "Column", (SELECT COUNT(*) FROM payment WHERE Amount IS NULL) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'TransactionDate' AS "Column", (SELECT COUNT(*) FROM payment WHERE TransactionDate IS NULL) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'TransactionType' AS "Column", (SELECT COUNT(*) FROM payment WHERE TransactionType IS NULL) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM payment WHERE Status IS NULL) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'RiskTag' AS "Column", (SELECT COUNT(*) FROM payment WHERE RiskTag IS NULL) AS n
UNION ALL
SELECT 'FraudAlert' AS "Table", 'AlertID' AS "Column", (SELECT COUNT(*) FROM fraud_alert WHERE AlertID IS NULL) AS n
UNION ALL
SELECT 'FraudAlert' AS "Table", 'CustomerID' AS "Column", (SELECT COUNT(*) FROM fraud_alert WHERE CustomerID IS NULL) AS n
UNION ALL
SELECT 'FraudAlert' AS "Table", 'AlertType' AS "Column", (SELECT COUNT(*) FROM fraud_alert WHERE AlertType IS NULL) AS n
UNION ALL
SELECT 'FraudAlert' AS "Table", 'AlertDate' AS "Column", (SELECT COUNT(*) FROM fraud_alert WHERE AlertDate IS NULL) AS n
UNION ALL
SELECT 'FraudAlert' AS "Table", 'RiskScore' AS "Column", (SELECT COUNT(*) FROM fraud_alert WHERE RiskScore IS NULL) AS n
UNION ALL
SELECT 'FraudAlert' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM fraud_alert WHERE Status IS NULL) AS n
UNION ALL
SELECT 'FraudAlert' AS "Table", 'RiskTag' AS "Column", (SELECT COUNT(*) FROM fraud_alert WHERE RiskTag IS NULL) AS n
)
