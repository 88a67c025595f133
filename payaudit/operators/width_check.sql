-- Strings over 255 code points and amounts not fitting DECIMAL(15,2), per column.
SELECT "Table", "Column", 'Width Check' AS "Check", CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS Status,
       CAST(n AS BIGINT) AS Violations
FROM (
SELECT 'Customer' AS "Table", 'FirstName' AS "Column", (SELECT COUNT(*) FROM bank_customer WHERE length(FirstName) > 255) AS n
UNION ALL
SELECT 'Customer' AS "Table", 'LastName' AS "Column", (SELECT COUNT(*) FROM bank_customer WHERE length(LastName) > 255) AS n
UNION ALL
SELECT 'Customer' AS "Table", 'Email' AS "Column", (SELECT COUNT(*) FROM bank_customer WHERE length(Email) > 255) AS n
UNION ALL
SELECT 'Customer' AS "Table", 'Phone' AS "Column", (SELECT COUNT(*) FROM bank_customer WHERE length(Phone) > 255) AS n
UNION ALL
SELECT 'Customer' AS "Table", 'CCCD_Passport' AS "Column", (SELECT COUNT(*) FROM bank_customer WHERE length(CCCD_Passport) > 255) AS n
UNION ALL
SELECT 'Customer' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM bank_customer WHERE length(Status) > 255) AS n
UNION ALL
SELECT 'BankAccount' AS "Table", 'AccountType' AS "Column", (SELECT COUNT(*) FROM bank_account WHERE length(AccountType) > 255) AS n
UNION ALL
SELECT 'BankAccount' AS "Table", 'AccountNumber' AS "Column", (SELECT COUNT(*) FROM bank_account WHERE length(AccountNumber) > 255) AS n
UNION ALL
SELECT 'BankAccount', 'Balance', (SELECT COUNT(*) FROM bank_account WHERE Balance IS NOT NULL AND TRY_CAST(Balance AS DECIMAL(15,2)) IS DISTINCT FROM Balance) AS n
UNION ALL
SELECT 'BankAccount' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM bank_account WHERE length(Status) > 255) AS n
UNION ALL
SELECT 'Card' AS "Table", 'CardNumber' AS "Column", (SELECT COUNT(*) FROM card WHERE length(CardNumber) > 255) AS n
UNION ALL
SELECT 'Card' AS "Table", 'CardType' AS "Column", (SELECT COUNT(*) FROM card WHERE length(CardType) > 255) AS n
UNION ALL
SELECT 'Card' AS "Table", 'CVV' AS "Column", (SELECT COUNT(*) FROM card WHERE length(CVV) > 255) AS n
UNION ALL
SELECT 'Card' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM card WHERE length(Status) > 255) AS n
UNION ALL
SELECT 'Merchant' AS "Table", 'MerchantName' AS "Column", (SELECT COUNT(*) FROM merchant WHERE length(MerchantName) > 255) AS n
UNION ALL
SELECT 'Merchant' AS "Table", 'Category' AS "Column", (SELECT COUNT(*) FROM merchant WHERE length(Category) > 255) AS n
UNION ALL
SELECT 'Device' AS "Table", 'DeviceType' AS "Column", (SELECT COUNT(*) FROM device WHERE length(DeviceType) > 255) AS n
UNION ALL
SELECT 'Device' AS "Table", 'DeviceFingerprint' AS "Column", (SELECT COUNT(*) FROM device WHERE length(DeviceFingerprint) > 255) AS n
UNION ALL
SELECT 'Device' AS "Table", 'IPAddress' AS "Column", (SELECT COUNT(*) FROM device WHERE length(IPAddress) > 255) AS n
UNION ALL
SELECT 'Device' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM device WHERE length(Status) > 255) AS n
UNION ALL
SELECT 'Device' AS "Table", 'RiskTag' AS "Column", (SELECT COUNT(*) FROM device WHERE length(RiskTag) > 255) AS n
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'AuthType' AS "Column", (SELECT COUNT(*) FROM auth_log WHERE length(AuthType) > 255) AS n
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM auth_log WHERE length(Status) > 255) AS n
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'OTPCode' AS "Column", (SELECT COUNT(*) FROM auth_log WHERE length(OTPCode) > 255) AS n
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'BiometricData' AS "Column", (SELECT COUNT(*) FROM auth_log WHERE length(BiometricData) > 255) AS n
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'RiskTag' AS "Column", (SELECT COUNT(*) FROM auth_log WHERE length(RiskTag) > 255) AS n
UNION ALL
SELECT 'PaymentTransaction', 'Amount', (SELECT COUNT(*) FROM payment WHERE Amount IS NOT NULL AND TRY_CAST(Amount AS DECIMAL(15,2)) IS DISTINCT FROM Amount) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'TransactionType' AS "Column", (SELECT COUNT(*) FROM payment WHERE length(TransactionType) > 255) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM payment WHERE length(Status) > 255) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'RiskTag' AS "Column", (SELECT COUNT(*) FROM payment WHERE length(RiskTag) > 255) AS n
UNION ALL
SELECT 'FraudAlert' AS "Table", 'AlertType' AS "Column", (SELECT COUNT(*) FROM fraud_alert WHERE length(AlertType) > 255) AS n
UNION ALL
SELECT 'FraudAlert' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM fraud_alert WHERE length(Status) > 255) AS n
UNION ALL
SELECT 'FraudAlert' AS "Table", 'RiskTag' AS "Column", (SELECT COUNT(*) FROM fraud_alert WHERE length(RiskTag) > 255) AS n
)
