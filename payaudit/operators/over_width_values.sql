-- Stored strings longer than 255 code points.
SELECT 'Customer' AS "Table", 'FirstName' AS "Column", CustomerID AS RowKey, CAST(length(FirstName) AS INTEGER) AS Length FROM bank_customer WHERE length(FirstName) > 255
UNION ALL
SELECT 'Customer' AS "Table", 'LastName' AS "Column", CustomerID AS RowKey, CAST(length(LastName) AS INTEGER) AS Length FROM bank_customer WHERE length(LastName) > 255
UNION ALL
SELECT 'Customer' AS "Table", 'Email' AS "Column", CustomerID AS RowKey, CAST(length(Email) AS INTEGER) AS Length FROM bank_customer WHERE length(Email) > 255
UNION ALL
SELECT 'Customer' AS "Table", 'Phone' AS "Column", CustomerID AS RowKey, CAST(length(Phone) AS INTEGER) AS Length FROM bank_customer WHERE length(Phone) > 255
UNION ALL
SELECT 'Customer' AS "Table", 'CCCD_Passport' AS "Column", CustomerID AS RowKey, CAST(length(CCCD_Passport) AS INTEGER) AS Length FROM bank_customer WHERE length(CCCD_Passport) > 255
UNION ALL
SELECT 'Customer' AS "Table", 'Status' AS "Column", CustomerID AS RowKey, CAST(length(Status) AS INTEGER) AS Length FROM bank_customer WHERE length(Status) > 255
UNION ALL
SELECT 'BankAccount' AS "Table", 'AccountType' AS "Column", AccountID AS RowKey, CAST(length(AccountType) AS INTEGER) AS Length FROM bank_account WHERE length(AccountType) > 255
UNION ALL
SELECT 'BankAccount' AS "Table", 'AccountNumber' AS "Column", AccountID AS RowKey, CAST(length(AccountNumber) AS INTEGER) AS Length FROM bank_account WHERE length(AccountNumber) > 255
UNION ALL
SELECT 'BankAccount' AS "Table", 'Status' AS "Column", AccountID AS RowKey, CAST(length(Status) AS INTEGER) AS Length FROM bank_account WHERE length(Status) > 255
UNION ALL
SELECT 'Card' AS "Table", 'CardNumber' AS "Column", CardID AS RowKey, CAST(length(CardNumber) AS INTEGER) AS Length FROM card WHERE length(CardNumber) > 255
UNION ALL
SELECT 'Card' AS "Table", 'CardType' AS "Column", CardID AS RowKey, CAST(length(CardType) AS INTEGER) AS Length FROM card WHERE length(CardType) > 255
UNION ALL
SELECT 'Card' AS "Table", 'CVV' AS "Column", CardID AS RowKey, CAST(length(CVV) AS INTEGER) AS Length FROM card WHERE length(CVV) > 255
UNION ALL
SELECT 'Card' AS "Table", 'Status' AS "Column", CardID AS RowKey, CAST(length(Status) AS INTEGER) AS Length FROM card WHERE length(Status) > 255
UNION ALL
SELECT 'Merchant' AS "Table", 'MerchantName' AS "Column", MerchantID AS RowKey, CAST(length(MerchantName) AS INTEGER) AS Length FROM merchant WHERE length(MerchantName) > 255
UNION ALL
SELECT 'Merchant' AS "Table", 'Category' AS "Column", MerchantID AS RowKey, CAST(length(Category) AS INTEGER) AS Length FROM merchant WHERE length(Category) > 255
UNION ALL
SELECT 'Device' AS "Table", 'DeviceType' AS "Column", DeviceID AS RowKey, CAST(length(DeviceType) AS INTEGER) AS Length FROM device WHERE length(DeviceType) > 255
UNION ALL
SELECT 'Device' AS "Table", 'DeviceFingerprint' AS "Column", DeviceID AS RowKey, CAST(length(DeviceFingerprint) AS INTEGER) AS Length FROM device WHERE length(DeviceFingerprint) > 255
UNION ALL
SELECT 'Device' AS "Table", 'IPAddress' AS "Column", DeviceID AS RowKey, CAST(length(IPAddress) AS INTEGER) AS Length FROM device WHERE length(IPAddress) > 255
UNION ALL
SELECT 'Device' AS "Table", 'Status' AS "Column", DeviceID AS RowKey, CAST(length(Status) AS INTEGER) AS Length FROM device WHERE length(Status) > 255
UNION ALL
SELECT 'Device' AS "Table", 'RiskTag' AS "Column", DeviceID AS RowKey, CAST(length(RiskTag) AS INTEGER) AS Length FROM device WHERE length(RiskTag) > 255
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'AuthType' AS "Column", AuthLogID AS RowKey, CAST(length(AuthType) AS INTEGER) AS Length FROM auth_log WHERE length(AuthType) > 255
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'Status' AS "Column", AuthLogID AS RowKey, CAST(length(Status) AS INTEGER) AS Length FROM auth_log WHERE length(Status) > 255
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'OTPCode' AS "Column", AuthLogID AS RowKey, CAST(length(OTPCode) AS INTEGER) AS Length FROM auth_log WHERE length(OTPCode) > 255
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'BiometricData' AS "Column", AuthLogID AS RowKey, CAST(length(BiometricData) AS INTEGER) AS Length FROM auth_log WHERE length(BiometricData) > 255
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'RiskTag' AS "Column", AuthLogID AS RowKey, CAST(length(RiskTag) AS INTEGER) AS Length FROM auth_log WHERE length(RiskTag) > 255
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'TransactionType' AS "Column", TransactionID AS RowKey, CAST(length(TransactionType) AS INTEGER) AS Length FROM payment WHERE length(TransactionType) > 255
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'Status' AS "Column", TransactionID AS RowKey, CAST(length(Status) AS INTEGER) AS Length FROM payment WHERE length(Status) > 255
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'RiskTag' AS "Column", TransactionID AS RowKey, CAST(length(RiskTag) AS INTEGER) AS Length FROM payment WHERE length(RiskTag) > 255
UNION ALL
SELECT 'FraudAlert' AS "Table", 'AlertType' AS "Column", AlertID AS RowKey, CAST(length(AlertType) AS INTEGER) AS Length FROM fraud_alert WHERE length(AlertType) > 255
UNION ALL
SELECT 'FraudAlert' AS "Table", 'Status' AS "Column", AlertID AS RowKey, CAST(length(Status) AS INTEGER) AS Length FROM fraud_alert WHERE length(Status) > 255
UNION ALL
SELECT 'FraudAlert' AS "Table", 'RiskTag' AS "Column", AlertID AS RowKey, CAST(length(RiskTag) AS INTEGER) AS Length FROM fraud_alert WHERE length(RiskTag) > 255
