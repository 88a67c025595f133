-- Each off-list value with its row count.
SELECT 'Customer' AS "Table", 'Status' AS "Column", Status AS Value, COUNT(*) AS Rows FROM bank_customer WHERE Status IS NOT NULL AND Status NOT IN ('Active', 'Suspended', 'Inactive') GROUP BY Status
UNION ALL
SELECT 'BankAccount' AS "Table", 'AccountType' AS "Column", AccountType AS Value, COUNT(*) AS Rows FROM bank_account WHERE AccountType IS NOT NULL AND AccountType NOT IN ('Checking', 'Savings', 'Credit') GROUP BY AccountType
UNION ALL
SELECT 'BankAccount' AS "Table", 'Status' AS "Column", Status AS Value, COUNT(*) AS Rows FROM bank_account WHERE Status IS NOT NULL AND Status NOT IN ('Active', 'Frozen', 'Closed') GROUP BY Status
UNION ALL
SELECT 'Card' AS "Table", 'CardType' AS "Column", CardType AS Value, COUNT(*) AS Rows FROM card WHERE CardType IS NOT NULL AND CardType NOT IN ('Debit', 'Credit', 'Prepaid') GROUP BY CardType
UNION ALL
SELECT 'Card' AS "Table", 'Status' AS "Column", Status AS Value, COUNT(*) AS Rows FROM card WHERE Status IS NOT NULL AND Status NOT IN ('Active', 'Blocked', 'Expired') GROUP BY Status
UNION ALL
SELECT 'Device' AS "Table", 'DeviceType' AS "Column", DeviceType AS Value, COUNT(*) AS Rows FROM device WHERE DeviceType IS NOT NULL AND DeviceType NOT IN ('Mobile', 'Desktop', 'Tablet') GROUP BY DeviceType
UNION ALL
SELECT 'Device' AS "Table", 'Status' AS "Column", Status AS Value, COUNT(*) AS Rows FROM device WHERE Status IS NOT NULL AND Status NOT IN ('Trusted', 'Suspicious', 'Blocked') GROUP BY Status
UNION ALL
SELECT 'Device' AS "Table", 'RiskTag' AS "Column", RiskTag AS Value, COUNT(*) AS Rows FROM device WHERE RiskTag IS NOT NULL AND RiskTag NOT IN ('Low', 'Medium', 'High') GROUP BY RiskTag
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'AuthType' AS "Column", AuthType AS Value, COUNT(*) AS Rows FROM auth_log WHERE AuthType IS NOT NULL AND AuthType NOT IN ('OTP', 'Biometric', 'Password') GROUP BY AuthType
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'Status' AS "Column", Status AS Value, COUNT(*) AS Rows FROM auth_log WHERE Status IS NOT NULL AND Status NOT IN ('Success', 'Failed', 'Pending') GROUP BY Status
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'RiskTag' AS "Column", RiskTag AS Value, COUNT(*) AS Rows FROM auth_log WHERE RiskTag IS NOT NULL AND RiskTag NOT IN ('Low', 'Medium', 'High') GROUP BY RiskTag
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'TransactionType' AS "Column", TransactionType AS Value, COUNT(*) AS Rows FROM payment WHERE TransactionType IS NOT NULL AND TransactionType NOT IN ('Online', 'POS', 'ATM', 'Transfer', 'Refund') GROUP BY TransactionType
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'Status' AS "Column", Status AS Value, COUNT(*) AS Rows FROM payment WHERE Status IS NOT NULL AND Status NOT IN ('Completed', 'Pending', 'Declined') GROUP BY Status
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'RiskTag' AS "Column", RiskTag AS Value, COUNT(*) AS Rows FROM payment WHERE RiskTag IS NOT NULL AND RiskTag NOT IN ('Low', 'Medium', 'High') GROUP BY RiskTag
UNION ALL
SELECT 'FraudAlert' AS "Table", 'Status' AS "Column", Status AS Value, COUNT(*) AS Rows FROM fraud_alert WHERE Status IS NOT NULL AND Status NOT IN ('Open', 'Resolved', 'False') GROUP BY Status
UNION ALL
SELECT 'FraudAlert' AS "Table", 'RiskTag' AS "Column", RiskTag AS Value, COUNT(*) AS Rows FROM fraud_alert WHERE RiskTag IS NOT NULL AND RiskTag NOT IN ('Low', 'Medium', 'High') GROUP BY RiskTag
