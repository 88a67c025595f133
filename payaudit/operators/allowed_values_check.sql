-- Non-NULL values outside the declared list, per enumerated column.
SELECT "Table", "Column", 'Allowed Values Check' AS "Check", CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS Status,
       CAST(n AS BIGINT) AS Violations
FROM (
SELECT 'Customer' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM bank_customer WHERE Status IS NOT NULL AND Status NOT IN ('Active', 'Suspended', 'Inactive')) AS n
UNION ALL
SELECT 'BankAccount' AS "Table", 'AccountType' AS "Column", (SELECT COUNT(*) FROM bank_account WHERE AccountType IS NOT NULL AND AccountType NOT IN ('Checking', 'Savings', 'Credit')) AS n
UNION ALL
SELECT 'BankAccount' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM bank_account WHERE Status IS NOT NULL AND Status NOT IN ('Active', 'Frozen', 'Closed')) AS n
UNION ALL
SELECT 'Card' AS "Table", 'CardType' AS "Column", (SELECT COUNT(*) FROM card WHERE CardType IS NOT NULL AND CardType NOT IN ('Debit', 'Credit', 'Prepaid')) AS n
UNION ALL
SELECT 'Card' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM card WHERE Status IS NOT NULL AND Status NOT IN ('Active', 'Blocked', 'Expired')) AS n
UNION ALL
SELECT 'Device' AS "Table", 'DeviceType' AS "Column", (SELECT COUNT(*) FROM device WHERE DeviceType IS NOT NULL AND DeviceType NOT IN ('Mobile', 'Desktop', 'Tablet')) AS n
UNION ALL
SELECT 'Device' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM device WHERE Status IS NOT NULL AND Status NOT IN ('Trusted', 'Suspicious', 'Blocked')) AS n
UNION ALL
SELECT 'Device' AS "Table", 'RiskTag' AS "Column", (SELECT COUNT(*) FROM device WHERE RiskTag IS NOT NULL AND RiskTag NOT IN ('Low', 'Medium', 'High')) AS n
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'AuthType' AS "Column", (SELECT COUNT(*) FROM auth_log WHERE AuthType IS NOT NULL AND AuthType NOT IN ('OTP', 'Biometric', 'Password')) AS n
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM auth_log WHERE Status IS NOT NULL AND Status NOT IN ('Success', 'Failed', 'Pending')) AS n
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'RiskTag' AS "Column", (SELECT COUNT(*) FROM auth_log WHERE RiskTag IS NOT NULL AND RiskTag NOT IN ('Low', 'Medium', 'High')) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'TransactionType' AS "Column", (SELECT COUNT(*) FROM payment WHERE TransactionType IS NOT NULL AND TransactionType NOT IN ('Online', 'POS', 'ATM', 'Transfer', 'Refund')) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM payment WHERE Status IS NOT NULL AND Status NOT IN ('Completed', 'Pending', 'Declined')) AS n
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'RiskTag' AS "Column", (SELECT COUNT(*) FROM payment WHERE RiskTag IS NOT NULL AND RiskTag NOT IN ('Low', 'Medium', 'High')) AS n
UNION ALL
SELECT 'FraudAlert' AS "Table", 'Status' AS "Column", (SELECT COUNT(*) FROM fraud_alert WHERE Status IS NOT NULL AND Status NOT IN ('Open', 'Resolved', 'False')) AS n
UNION ALL
SELECT 'FraudAlert' AS "Table", 'RiskTag' AS "Column", (SELECT COUNT(*) FROM fraud_alert WHERE RiskTag IS NOT NULL AND RiskTag NOT IN ('Low', 'Medium', 'High')) AS n
)
