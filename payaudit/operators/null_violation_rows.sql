-- One row per stored row and required column holding NULL.
SELECT 'Customer' AS "Table", 'CustomerID' AS "Column", CustomerID AS RowKey FROM bank_customer WHERE CustomerID IS NULL
UNION ALL
SELECT 'Customer' AS "Table", 'FirstName' AS "Column", CustomerID AS RowKey FROM bank_customer WHERE FirstName IS NULL
UNION ALL
SELECT 'Customer' AS "Table", 'LastName' AS "Column", CustomerID AS RowKey FROM bank_customer WHERE LastName IS NULL
UNION ALL
SELECT 'Customer' AS "Table", 'Email' AS "Column", CustomerID AS RowKey FROM bank_customer WHERE Email IS NULL
UNION ALL
SELECT 'Customer' AS "Table", 'CCCD_Passport' AS "Column", CustomerID AS RowKey FROM bank_customer WHERE CCCD_Passport IS NULL
UNION ALL
SELECT 'Customer' AS "Table", 'DateOfBirth' AS "Column", CustomerID AS RowKey FROM bank_customer WHERE DateOfBirth IS NULL
UNION ALL
SELECT 'Customer' AS "Table", 'Status' AS "Column", CustomerID AS RowKey FROM bank_customer WHERE Status IS NULL
UNION ALL
SELECT 'BankAccount' AS "Table", 'AccountID' AS "Column", AccountID AS RowKey FROM bank_account WHERE AccountID IS NULL
UNION ALL
SELECT 'BankAccount' AS "Table", 'CustomerID' AS "Column", AccountID AS RowKey FROM bank_account WHERE CustomerID IS NULL
UNION ALL
SELECT 'BankAccount' AS "Table", 'AccountType' AS "Column", AccountID AS RowKey FROM bank_account WHERE AccountType IS NULL
UNION ALL
SELECT 'BankAccount' AS "Table", 'AccountNumber' AS "Column", AccountID AS RowKey FROM bank_account WHERE AccountNumber IS NULL
UNION ALL
SELECT 'BankAccount' AS "Table", 'Balance' AS "Column", AccountID AS RowKey FROM bank_account WHERE Balance IS NULL
UNION ALL
SELECT 'BankAccount' AS "Table", 'OpenDate' AS "Column", AccountID AS RowKey FROM bank_account WHERE OpenDate IS NULL
UNION ALL
SELECT 'BankAccount' AS "Table", 'Status' AS "Column", AccountID AS RowKey FROM bank_account WHERE Status IS NULL
UNION ALL
SELECT 'Card' AS "Table", 'AccountID' AS "Column", CardID AS RowKey FROM card WHERE AccountID IS NULL
UNION ALL
SELECT 'Card' AS "Table", 'CardNumber' AS "Column", CardID AS RowKey FROM card WHERE CardNumber IS NULL
UNION ALL
SELECT 'Card' AS "Table", 'CardType' AS "Column", CardID AS RowKey FROM card WHERE CardType IS NULL
UNION ALL
SELECT 'Card' AS "Table", 'ExpiryDate' AS "Column", CardID AS RowKey FROM card WHERE ExpiryDate IS NULL
UNION ALL
SELECT 'Card' AS "Table", 'CVV' AS "Column", CardID AS RowKey FROM card WHERE CVV IS NULL
UNION ALL
SELECT 'Card' AS "Table", 'Status' AS "Column", CardID AS RowKey FROM card WHERE Status IS NULL
UNION ALL
SELECT 'Merchant' AS "Table", 'MerchantID' AS "Column", MerchantID AS RowKey FROM merchant WHERE MerchantID IS NULL
UNION ALL
SELECT 'Merchant' AS "Table", 'MerchantName' AS "Column", MerchantID AS RowKey FROM merchant WHERE MerchantName IS NULL
UNION ALL
SELECT 'Merchant' AS "Table", 'RiskScore' AS "Column", MerchantID AS RowKey FROM merchant WHERE RiskScore IS NULL
UNION ALL
SELECT 'Device' AS "Table", 'CustomerID' AS "Column", DeviceID AS RowKey FROM device WHERE CustomerID IS NULL
UNION ALL
SELECT 'Device' AS "Table", 'DeviceType' AS "Column", DeviceID AS RowKey FROM device WHERE DeviceType IS NULL
UNION ALL
SELECT 'Device' AS "Table", 'DeviceFingerprint' AS "Column", DeviceID AS RowKey FROM device WHERE DeviceFingerprint IS NULL
UNION ALL
SELECT 'Device' AS "Table", 'Status' AS "Column", DeviceID AS RowKey FROM device WHERE Status IS NULL
UNION ALL
SELECT 'Device' AS "Table", 'RiskTag' AS "Column", DeviceID AS RowKey FROM device WHERE RiskTag IS NULL
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'CustomerID' AS "Column", AuthLogID AS RowKey FROM auth_log WHERE CustomerID IS NULL
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'AuthType' AS "Column", AuthLogID AS RowKey FROM auth_log WHERE AuthType IS NULL
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'AuthDate' AS "Column", AuthLogID AS RowKey FROM auth_log WHERE AuthDate IS NULL
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'Status' AS "Column", AuthLogID AS RowKey FROM auth_log WHERE Status IS NULL
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'RiskTag' AS "Column", AuthLogID AS RowKey FROM auth_log WHERE RiskTag IS NULL
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'AccountID' AS "Column", TransactionID AS RowKey FROM payment WHERE AccountID IS NULL
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'MerchantID' AS "Column", TransactionID AS RowKey FROM payment WHERE MerchantID IS NULL
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'Amount' AS "Column", TransactionID AS RowKey FROM payment WHERE Amount IS NULL
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'TransactionDate' AS "Column", TransactionID AS RowKey FROM payment WHERE TransactionDate IS NULL
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'TransactionType' AS "Column", TransactionID AS RowKey FROM payment WHERE TransactionType IS NULL
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'Status' AS "Column", TransactionID AS RowKey FROM payment WHERE Status IS NULL
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'RiskTag' AS "Column", TransactionID AS RowKey FROM payment WHERE RiskTag IS NULL
UNION ALL
SELECT 'FraudAlert' AS "Table", 'AlertID' AS "Column", AlertID AS RowKey FROM fraud_alert WHERE AlertID IS NULL
UNION ALL
SELECT 'FraudAlert' AS "Table", 'CustomerID' AS "Column", AlertID AS RowKey FROM fraud_alert WHERE CustomerID IS NULL
UNION ALL
SELECT 'FraudAlert' AS "Table", 'AlertType' AS "Column", AlertID AS RowKey FROM fraud_alert WHERE AlertType IS NULL
UNION ALL
SELECT 'FraudAlert' AS "Table", 'AlertDate' AS "Column", AlertID AS RowKey FROM fraud_alert WHERE AlertDate IS NULL
UNION ALL
SELECT 'FraudAlert' AS "Table", 'RiskScore' AS "Column", AlertID AS RowKey FROM fraud_alert WHERE RiskScore IS NULL
UNION ALL
SELECT 'FraudAlert' AS "Table", 'Status' AS "Column", AlertID AS RowKey FROM fraud_alert WHERE Status IS NULL
UNION ALL
SELECT 'FraudAlert' AS "Table", 'RiskTag' AS "Column", AlertID AS RowKey FROM fraud_alert WHERE RiskTag IS NULL
