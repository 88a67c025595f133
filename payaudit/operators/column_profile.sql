-- Rows, NULLs, distinct values, minimum and maximum of every column.
SELECT 'bank_customer' AS "Table", 'CustomerID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(CustomerID) AS Nulls,
       COUNT(DISTINCT CustomerID) AS "Distinct", CAST(MIN(CustomerID) AS VARCHAR) AS MinValue, CAST(MAX(CustomerID) AS VARCHAR) AS MaxValue
FROM bank_customer
UNION ALL
SELECT 'bank_customer' AS "Table", 'FirstName' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(FirstName) AS Nulls,
       COUNT(DISTINCT FirstName) AS "Distinct", CAST(MIN(FirstName) AS VARCHAR) AS MinValue, CAST(MAX(FirstName) AS VARCHAR) AS MaxValue
FROM bank_customer
UNION ALL
SELECT 'bank_customer' AS "Table", 'LastName' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(LastName) AS Nulls,
       COUNT(DISTINCT LastName) AS "Distinct", CAST(MIN(LastName) AS VARCHAR) AS MinValue, CAST(MAX(LastName) AS VARCHAR) AS MaxValue
FROM bank_customer
UNION ALL
SELECT 'bank_customer' AS "Table", 'Email' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(Email) AS Nulls,
       COUNT(DISTINCT Email) AS "Distinct", CAST(MIN(Email) AS VARCHAR) AS MinValue, CAST(MAX(Email) AS VARCHAR) AS MaxValue
FROM bank_customer
UNION ALL
SELECT 'bank_customer' AS "Table", 'Phone' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(Phone) AS Nulls,
       COUNT(DISTINCT Phone) AS "Distinct", CAST(MIN(Phone) AS VARCHAR) AS MinValue, CAST(MAX(Phone) AS VARCHAR) AS MaxValue
FROM bank_customer
UNION ALL
SELECT 'bank_customer' AS "Table", 'Address' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(Address) AS Nulls,
       COUNT(DISTINCT Address) AS "Distinct", CAST(MIN(Address) AS VARCHAR) AS MinValue, CAST(MAX(Address) AS VARCHAR) AS MaxValue
FROM bank_customer
UNION ALL
SELECT 'bank_customer' AS "Table", 'CCCD_Passport' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(CCCD_Passport) AS Nulls,
       COUNT(DISTINCT CCCD_Passport) AS "Distinct", CAST(MIN(CCCD_Passport) AS VARCHAR) AS MinValue, CAST(MAX(CCCD_Passport) AS VARCHAR) AS MaxValue
FROM bank_customer
UNION ALL
SELECT 'bank_customer' AS "Table", 'DateOfBirth' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(DateOfBirth) AS Nulls,
       COUNT(DISTINCT DateOfBirth) AS "Distinct", CAST(MIN(DateOfBirth) AS VARCHAR) AS MinValue, CAST(MAX(DateOfBirth) AS VARCHAR) AS MaxValue
FROM bank_customer
UNION ALL
SELECT 'bank_customer' AS "Table", 'Status' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(Status) AS Nulls,
       COUNT(DISTINCT Status) AS "Distinct", CAST(MIN(Status) AS VARCHAR) AS MinValue, CAST(MAX(Status) AS VARCHAR) AS MaxValue
FROM bank_customer
UNION ALL
SELECT 'bank_account' AS "Table", 'AccountID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(AccountID) AS Nulls,
       COUNT(DISTINCT AccountID) AS "Distinct", CAST(MIN(AccountID) AS VARCHAR) AS MinValue, CAST(MAX(AccountID) AS VARCHAR) AS MaxValue
FROM bank_account
UNION ALL
SELECT 'bank_account' AS "Table", 'CustomerID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(CustomerID) AS Nulls,
       COUNT(DISTINCT CustomerID) AS "Distinct", CAST(MIN(CustomerID) AS VARCHAR) AS MinValue, CAST(MAX(CustomerID) AS VARCHAR) AS MaxValue
FROM bank_account
UNION ALL
SELECT 'bank_account' AS "Table", 'AccountType' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(AccountType) AS Nulls,
       COUNT(DISTINCT AccountType) AS "Distinct", CAST(MIN(AccountType) AS VARCHAR) AS MinValue, CAST(MAX(AccountType) AS VARCHAR) AS MaxValue
FROM bank_account
UNION ALL
SELECT 'bank_account' AS "Table", 'AccountNumber' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(AccountNumber) AS Nulls,
       COUNT(DISTINCT AccountNumber) AS "Distinct", CAST(MIN(AccountNumber) AS VARCHAR) AS MinValue, CAST(MAX(AccountNumber) AS VARCHAR) AS MaxValue
FROM bank_account
UNION ALL
SELECT 'bank_account' AS "Table", 'Balance' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(Balance) AS Nulls,
       COUNT(DISTINCT Balance) AS "Distinct", CAST(MIN(Balance) AS VARCHAR) AS MinValue, CAST(MAX(Balance) AS VARCHAR) AS MaxValue
FROM bank_account
UNION ALL
SELECT 'bank_account' AS "Table", 'OpenDate' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(OpenDate) AS Nulls,
       COUNT(DISTINCT OpenDate) AS "Distinct", CAST(MIN(OpenDate) AS VARCHAR) AS MinValue, CAST(MAX(OpenDate) AS VARCHAR) AS MaxValue
FROM bank_account
UNION ALL
SELECT 'bank_account' AS "Table", 'Status' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(Status) AS Nulls,
       COUNT(DISTINCT Status) AS "Distinct", CAST(MIN(Status) AS VARCHAR) AS MinValue, CAST(MAX(Status) AS VARCHAR) AS MaxValue
FROM bank_account
UNION ALL
SELECT 'card' AS "Table", 'CardID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(CardID) AS Nulls,
       COUNT(DISTINCT CardID) AS "Distinct", CAST(MIN(CardID) AS VARCHAR) AS MinValue, CAST(MAX(CardID) AS VARCHAR) AS MaxValue
FROM card
UNION ALL
SELECT 'card' AS "Table", 'AccountID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(AccountID) AS Nulls,
       COUNT(DISTINCT AccountID) AS "Distinct", CAST(MIN(AccountID) AS VARCHAR) AS MinValue, CAST(MAX(AccountID) AS VARCHAR) AS MaxValue
FROM card
UNION ALL
SELECT 'card' AS "Table", 'CardNumber' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(CardNumber) AS Nulls,
       COUNT(DISTINCT CardNumber) AS "Distinct", CAST(MIN(CardNumber) AS VARCHAR) AS MinValue, CAST(MAX(CardNumber) AS VARCHAR) AS MaxValue
FROM card
UNION ALL
SELECT 'card' AS "Table", 'CardType' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(CardType) AS Nulls,
       COUNT(DISTINCT CardType) AS "Distinct", CAST(MIN(CardType) AS VARCHAR) AS MinValue, CAST(MAX(CardType) AS VARCHAR) AS MaxValue
FROM card
UNION ALL
SELECT 'card' AS "Table", 'ExpiryDate' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(ExpiryDate) AS Nulls,
       COUNT(DISTINCT ExpiryDate) AS "Distinct", CAST(MIN(ExpiryDate) AS VARCHAR) AS MinValue, CAST(MAX(ExpiryDate) AS VARCHAR) AS MaxValue
FROM card
UNION ALL
SELECT 'card' AS "Table", 'CVV' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(CVV) AS Nulls,
       COUNT(DISTINCT CVV) AS "Distinct", CAST(MIN(CVV) AS VARCHAR) AS MinValue, CAST(MAX(CVV) AS VARCHAR) AS MaxValue
FROM card
UNION ALL
SELECT 'card' AS "Table", 'Status' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(Status) AS Nulls,
       COUNT(DISTINCT Status) AS "Distinct", CAST(MIN(Status) AS VARCHAR) AS MinValue, CAST(MAX(Status) AS VARCHAR) AS MaxValue
FROM card
UNION ALL
SELECT 'merchant' AS "Table", 'MerchantID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(MerchantID) AS Nulls,
       COUNT(DISTINCT MerchantID) AS "Distinct", CAST(MIN(MerchantID) AS VARCHAR) AS MinValue, CAST(MAX(MerchantID) AS VARCHAR) AS MaxValue
FROM merchant
UNION ALL
SELECT 'merchant' AS "Table", 'MerchantName' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(MerchantName) AS Nulls,
       COUNT(DISTINCT MerchantName) AS "Distinct", CAST(MIN(MerchantName) AS VARCHAR) AS MinValue, CAST(MAX(MerchantName) AS VARCHAR) AS MaxValue
FROM merchant
UNION ALL
SELECT 'merchant' AS "Table", 'Category' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(Category) AS Nulls,
       COUNT(DISTINCT Category) AS "Distinct", CAST(MIN(Category) AS VARCHAR) AS MinValue, CAST(MAX(Category) AS VARCHAR) AS MaxValue
FROM merchant
UNION ALL
SELECT 'merchant' AS "Table", 'Location' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(Location) AS Nulls,
       COUNT(DISTINCT Location) AS "Distinct", CAST(MIN(Location) AS VARCHAR) AS MinValue, CAST(MAX(Location) AS VARCHAR) AS MaxValue
FROM merchant
UNION ALL
SELECT 'merchant' AS "Table", 'RiskScore' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(RiskScore) AS Nulls,
       COUNT(DISTINCT RiskScore) AS "Distinct", CAST(MIN(RiskScore) AS VARCHAR) AS MinValue, CAST(MAX(RiskScore) AS VARCHAR) AS MaxValue
FROM merchant
UNION ALL
SELECT 'device' AS "Table", 'DeviceID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(DeviceID) AS Nulls,
       COUNT(DISTINCT DeviceID) AS "Distinct", CAST(MIN(DeviceID) AS VARCHAR) AS MinValue, CAST(MAX(DeviceID) AS VARCHAR) AS MaxValue
FROM device
UNION ALL
SELECT 'device' AS "Table", 'CustomerID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(CustomerID) AS Nulls,
       COUNT(DISTINCT CustomerID) AS "Distinct", CAST(MIN(CustomerID) AS VARCHAR) AS MinValue, CAST(MAX(CustomerID) AS VARCHAR) AS MaxValue
FROM device
UNION ALL
SELECT 'device' AS "Table", 'DeviceType' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(DeviceType) AS Nulls,
       COUNT(DISTINCT DeviceType) AS "Distinct", CAST(MIN(DeviceType) AS VARCHAR) AS MinValue, CAST(MAX(DeviceType) AS VARCHAR) AS MaxValue
FROM device
UNION ALL
SELECT 'device' AS "Table", 'DeviceFingerprint' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(DeviceFingerprint) AS Nulls,
       COUNT(DISTINCT DeviceFingerprint) AS "Distinct", CAST(MIN(DeviceFingerprint) AS VARCHAR) AS MinValue, CAST(MAX(DeviceFingerprint) AS VARCHAR) AS MaxValue
FROM device
UNION ALL
SELECT 'device' AS "Table", 'IPAddress' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(IPAddress) AS Nulls,
       COUNT(DISTINCT IPAddress) AS "Distinct", CAST(MIN(IPAddress) AS VARCHAR) AS MinValue, CAST(MAX(IPAddress) AS VARCHAR) AS MaxValue
FROM device
UNION ALL
SELECT 'device' AS "Table", 'LastUsed' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(LastUsed) AS Nulls,
       COUNT(DISTINCT LastUsed) AS "Distinct", CAST(MIN(LastUsed) AS VARCHAR) AS MinValue, CAST(MAX(LastUsed) AS VARCHAR) AS MaxValue
FROM device
UNION ALL
SELECT 'device' AS "Table", 'Status' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(Status) AS Nulls,
       COUNT(DISTINCT Status) AS "Distinct", CAST(MIN(Status) AS VARCHAR) AS MinValue, CAST(MAX(Status) AS VARCHAR) AS MaxValue
FROM device
UNION ALL
SELECT 'device' AS "Table", 'RiskTag' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(RiskTag) AS Nulls,
       COUNT(DISTINCT RiskTag) AS "Distinct", CAST(MIN(RiskTag) AS VARCHAR) AS MinValue, CAST(MAX(RiskTag) AS VARCHAR) AS MaxValue
FROM device
UNION ALL
SELECT 'auth_log' AS "Table", 'AuthLogID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(AuthLogID) AS Nulls,
       COUNT(DISTINCT AuthLogID) AS "Distinct", CAST(MIN(AuthLogID) AS VARCHAR) AS MinValue, CAST(MAX(AuthLogID) AS VARCHAR) AS MaxValue
FROM auth_log
UNION ALL
SELECT 'auth_log' AS "Table", 'CustomerID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(CustomerID) AS Nulls,
       COUNT(DISTINCT CustomerID) AS "Distinct", CAST(MIN(CustomerID) AS VARCHAR) AS MinValue, CAST(MAX(CustomerID) AS VARCHAR) AS MaxValue
FROM auth_log
UNION ALL
SELECT 'auth_log' AS "Table", 'TransactionID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(TransactionID) AS Nulls,
       COUNT(DISTINCT TransactionID) AS "Distinct", CAST(MIN(TransactionID) AS VARCHAR) AS MinValue, CAST(MAX(TransactionID) AS VARCHAR) AS MaxValue
FROM auth_log
UNION ALL
SELECT 'auth_log' AS "Table", 'AuthType' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(AuthType) AS Nulls,
       COUNT(DISTINCT AuthType) AS "Distinct", CAST(MIN(AuthType) AS VARCHAR) AS MinValue, CAST(MAX(AuthType) AS VARCHAR) AS MaxValue
FROM auth_log
UNION ALL
SELECT 'auth_log' AS "Table", 'AuthDate' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(AuthDate) AS Nulls,
       COUNT(DISTINCT AuthDate) AS "Distinct", CAST(MIN(AuthDate) AS VARCHAR) AS MinValue, CAST(MAX(AuthDate) AS VARCHAR) AS MaxValue
FROM auth_log
UNION ALL
SELECT 'auth_log' AS "Table", 'Status' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(Status) AS Nulls,
       COUNT(DISTINCT Status) AS "Distinct", CAST(MIN(Status) AS VARCHAR) AS MinValue, CAST(MAX(Status) AS VARCHAR) AS MaxValue
FROM auth_log
UNION ALL
SELECT 'auth_log' AS "Table", 'OTPCode' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(OTPCode) AS Nulls,
       COUNT(DISTINCT OTPCode) AS "Distinct", CAST(MIN(OTPCode) AS VARCHAR) AS MinValue, CAST(MAX(OTPCode) AS VARCHAR) AS MaxValue
FROM auth_log
UNION ALL
SELECT 'auth_log' AS "Table", 'BiometricData' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(BiometricData) AS Nulls,
       COUNT(DISTINCT BiometricData) AS "Distinct", CAST(MIN(BiometricData) AS VARCHAR) AS MinValue, CAST(MAX(BiometricData) AS VARCHAR) AS MaxValue
FROM auth_log
UNION ALL
SELECT 'auth_log' AS "Table", 'DeviceID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(DeviceID) AS Nulls,
       COUNT(DISTINCT DeviceID) AS "Distinct", CAST(MIN(DeviceID) AS VARCHAR) AS MinValue, CAST(MAX(DeviceID) AS VARCHAR) AS MaxValue
FROM auth_log
UNION ALL
SELECT 'auth_log' AS "Table", 'RiskTag' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(RiskTag) AS Nulls,
       COUNT(DISTINCT RiskTag) AS "Distinct", CAST(MIN(RiskTag) AS VARCHAR) AS MinValue, CAST(MAX(RiskTag) AS VARCHAR) AS MaxValue
FROM auth_log
UNION ALL
SELECT 'payment' AS "Table", 'TransactionID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(TransactionID) AS Nulls,
       COUNT(DISTINCT TransactionID) AS "Distinct", CAST(MIN(TransactionID) AS VARCHAR) AS MinValue, CAST(MAX(TransactionID) AS VARCHAR) AS MaxValue
FROM payment
UNION ALL
SELECT 'payment' AS "Table", 'AccountID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(AccountID) AS Nulls,
       COUNT(DISTINCT AccountID) AS "Distinct", CAST(MIN(AccountID) AS VARCHAR) AS MinValue, CAST(MAX(AccountID) AS VARCHAR) AS MaxValue
FROM payment
UNION ALL
SELECT 'payment' AS "Table", 'CardID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(CardID) AS Nulls,
       COUNT(DISTINCT CardID) AS "Distinct", CAST(MIN(CardID) AS VARCHAR) AS MinValue, CAST(MAX(CardID) AS VARCHAR) AS MaxValue
FROM payment
UNION ALL
SELECT 'payment' AS "Table", 'MerchantID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(MerchantID) AS Nulls,
       COUNT(DISTINCT MerchantID) AS "Distinct", CAST(MIN(MerchantID) AS VARCHAR) AS MinValue, CAST(MAX(MerchantID) AS VARCHAR) AS MaxValue
FROM payment
UNION ALL
SELECT 'payment' AS "Table", 'Amount' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(Amount) AS Nulls,
       COUNT(DISTINCT Amount) AS "Distinct", CAST(MIN(Amount) AS VARCHAR) AS MinValue, CAST(MAX(Amount) AS VARCHAR) AS MaxValue
FROM payment
UNION ALL
SELECT 'payment' AS "Table", 'TransactionDate' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(TransactionDate) AS Nulls,
       COUNT(DISTINCT TransactionDate) AS "Distinct", CAST(MIN(TransactionDate) AS VARCHAR) AS MinValue, CAST(MAX(TransactionDate) AS VARCHAR) AS MaxValue
FROM payment
UNION ALL
SELECT 'payment' AS "Table", 'TransactionType' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(TransactionType) AS Nulls,
       COUNT(DISTINCT TransactionType) AS "Distinct", CAST(MIN(TransactionType) AS VARCHAR) AS MinValue, CAST(MAX(TransactionType) AS VARCHAR) AS MaxValue
FROM payment
UNION ALL
SELECT 'payment' AS "Table", 'Status' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(Status) AS Nulls,
       COUNT(DISTINCT Status) AS "Distinct", CAST(MIN(Status) AS VARCHAR) AS MinValue, CAST(MAX(Status) AS VARCHAR) AS MaxValue
FROM payment
UNION ALL
SELECT 'payment' AS "Table", 'DeviceID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(DeviceID) AS Nulls,
       COUNT(DISTINCT DeviceID) AS "Distinct", CAST(MIN(DeviceID) AS VARCHAR) AS MinValue, CAST(MAX(DeviceID) AS VARCHAR) AS MaxValue
FROM payment
UNION ALL
SELECT 'payment' AS "Table", 'AuthLogID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(AuthLogID) AS Nulls,
       COUNT(DISTINCT AuthLogID) AS "Distinct", CAST(MIN(AuthLogID) AS VARCHAR) AS MinValue, CAST(MAX(AuthLogID) AS VARCHAR) AS MaxValue
FROM payment
UNION ALL
SELECT 'payment' AS "Table", 'RiskTag' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(RiskTag) AS Nulls,
       COUNT(DISTINCT RiskTag) AS "Distinct", CAST(MIN(RiskTag) AS VARCHAR) AS MinValue, CAST(MAX(RiskTag) AS VARCHAR) AS MaxValue
FROM payment
UNION ALL
SELECT 'fraud_alert' AS "Table", 'AlertID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(AlertID) AS Nulls,
       COUNT(DISTINCT AlertID) AS "Distinct", CAST(MIN(AlertID) AS VARCHAR) AS MinValue, CAST(MAX(AlertID) AS VARCHAR) AS MaxValue
FROM fraud_alert
UNION ALL
SELECT 'fraud_alert' AS "Table", 'TransactionID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(TransactionID) AS Nulls,
       COUNT(DISTINCT TransactionID) AS "Distinct", CAST(MIN(TransactionID) AS VARCHAR) AS MinValue, CAST(MAX(TransactionID) AS VARCHAR) AS MaxValue
FROM fraud_alert
UNION ALL
SELECT 'fraud_alert' AS "Table", 'CustomerID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(CustomerID) AS Nulls,
       COUNT(DISTINCT CustomerID) AS "Distinct", CAST(MIN(CustomerID) AS VARCHAR) AS MinValue, CAST(MAX(CustomerID) AS VARCHAR) AS MaxValue
FROM fraud_alert
UNION ALL
SELECT 'fraud_alert' AS "Table", 'DeviceID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(DeviceID) AS Nulls,
       COUNT(DISTINCT DeviceID) AS "Distinct", CAST(MIN(DeviceID) AS VARCHAR) AS MinValue, CAST(MAX(DeviceID) AS VARCHAR) AS MaxValue
FROM fraud_alert
UNION ALL
SELECT 'fraud_alert' AS "Table", 'AuthLogID' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(AuthLogID) AS Nulls,
       COUNT(DISTINCT AuthLogID) AS "Distinct", CAST(MIN(AuthLogID) AS VARCHAR) AS MinValue, CAST(MAX(AuthLogID) AS VARCHAR) AS MaxValue
FROM fraud_alert
UNION ALL
SELECT 'fraud_alert' AS "Table", 'AlertType' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(AlertType) AS Nulls,
       COUNT(DISTINCT AlertType) AS "Distinct", CAST(MIN(AlertType) AS VARCHAR) AS MinValue, CAST(MAX(AlertType) AS VARCHAR) AS MaxValue
FROM fraud_alert
UNION ALL
SELECT 'fraud_alert' AS "Table", 'AlertDate' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(AlertDate) AS Nulls,
       COUNT(DISTINCT AlertDate) AS "Distinct", CAST(MIN(AlertDate) AS VARCHAR) AS MinValue, CAST(MAX(AlertDate) AS VARCHAR) AS MaxValue
FROM fraud_alert
UNION ALL
SELECT 'fraud_alert' AS "Table", 'RiskScore' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(RiskScore) AS Nulls,
       COUNT(DISTINCT RiskScore) AS "Distinct", CAST(MIN(RiskScore) AS VARCHAR) AS MinValue, CAST(MAX(RiskScore) AS VARCHAR) AS MaxValue
FROM fraud_alert
UNION ALL
SELECT 'fraud_alert' AS "Table", 'Status' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(Status) AS Nulls,
       COUNT(DISTINCT Status) AS "Distinct", CAST(MIN(Status) AS VARCHAR) AS MinValue, CAST(MAX(Status) AS VARCHAR) AS MaxValue
FROM fraud_alert
UNION ALL
SELECT 'fraud_alert' AS "Table", 'RiskTag' AS "Column", COUNT(*) AS Rows, COUNT(*) - COUNT(RiskTag) AS Nulls,
       COUNT(DISTINCT RiskTag) AS "Distinct", CAST(MIN(RiskTag) AS VARCHAR) AS MinValue, CAST(MAX(RiskTag) AS VARCHAR) AS MaxValue
FROM fraud_alert
