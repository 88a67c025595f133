-- Off-list values with the listed value they equal up to case and surrounding blanks.
SELECT 'Customer' AS "Table", 'Status' AS "Column", Status AS Value,
       CASE lower(regexp_replace(Status, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) WHEN 'active' THEN 'Active' WHEN 'suspended' THEN 'Suspended' WHEN 'inactive' THEN 'Inactive' END AS Normalized,
       COUNT(*) AS Rows
FROM bank_customer WHERE Status IS NOT NULL AND Status NOT IN ('Active', 'Suspended', 'Inactive') GROUP BY Status
UNION ALL
SELECT 'BankAccount' AS "Table", 'AccountType' AS "Column", AccountType AS Value,
       CASE lower(regexp_replace(AccountType, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) WHEN 'checking' THEN 'Checking' WHEN 'savings' THEN 'Savings' WHEN 'credit' THEN 'Credit' END AS Normalized,
       COUNT(*) AS Rows
FROM bank_account WHERE AccountType IS NOT NULL AND AccountType NOT IN ('Checking', 'Savings', 'Credit') GROUP BY AccountType
UNION ALL
SELECT 'BankAccount' AS "Table", 'Status' AS "Column", Status AS Value,
       CASE lower(regexp_replace(Status, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) WHEN 'active' THEN 'Active' WHEN 'frozen' THEN 'Frozen' WHEN 'closed' THEN 'Closed' END AS Normalized,
       COUNT(*) AS Rows
FROM bank_account WHERE Status IS NOT NULL AND Status NOT IN ('Active', 'Frozen', 'Closed') GROUP BY Status
UNION ALL
SELECT 'Card' AS "Table", 'CardType' AS "Column", CardType AS Value,
       CASE lower(regexp_replace(CardType, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) WHEN 'debit' THEN 'Debit' WHEN 'credit' THEN 'Credit' WHEN 'prepaid' THEN 'Prepaid' END AS Normalized,
       COUNT(*) AS Rows
FROM card WHERE CardType IS NOT NULL AND CardType NOT IN ('Debit', 'Credit', 'Prepaid') GROUP BY CardType
UNION ALL
SELECT 'Card' AS "Table", 'Status' AS "Column", Status AS Value,
       CASE lower(regexp_replace(Status, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) WHEN 'active' THEN 'Active' WHEN 'blocked' THEN 'Blocked' WHEN 'expired' THEN 'Expired' END AS Normalized,
       COUNT(*) AS Rows
FROM card WHERE Status IS NOT NULL AND Status NOT IN ('Active', 'Blocked', 'Expired') GROUP BY Status
UNION ALL
SELECT 'Device' AS "Table", 'DeviceType' AS "Column", DeviceType AS Value,
       CASE lower(regexp_replace(DeviceType, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) WHEN 'mobile' THEN 'Mobile' WHEN 'desktop' THEN 'Desktop' WHEN 'tablet' THEN 'Tablet' END AS Normalized,
       COUNT(*) AS Rows
FROM device WHERE DeviceType IS NOT NULL AND DeviceType NOT IN ('Mobile', 'Desktop', 'Tablet') GROUP BY DeviceType
UNION ALL
SELECT 'Device' AS "Table", 'Status' AS "Column", Status AS Value,
       CASE lower(regexp_replace(Status, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) WHEN 'trusted' THEN 'Trusted' WHEN 'suspicious' THEN 'Suspicious' WHEN 'blocked' THEN 'Blocked' END AS Normalized,
       COUNT(*) AS Rows
FROM device WHERE Status IS NOT NULL AND Status NOT IN ('Trusted', 'Suspicious', 'Blocked') GROUP BY Status
UNION ALL
SELECT 'Device' AS "Table", 'RiskTag' AS "Column", RiskTag AS Value,
       CASE lower(regexp_replace(RiskTag, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High' END AS Normalized,
       COUNT(*) AS Rows
FROM device WHERE RiskTag IS NOT NULL AND RiskTag NOT IN ('Low', 'Medium', 'High') GROUP BY RiskTag
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'AuthType' AS "Column", AuthType AS Value,
       CASE lower(regexp_replace(AuthType, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) WHEN 'otp' THEN 'OTP' WHEN 'biometric' THEN 'Biometric' WHEN 'password' THEN 'Password' END AS Normalized,
       COUNT(*) AS Rows
FROM auth_log WHERE AuthType IS NOT NULL AND AuthType NOT IN ('OTP', 'Biometric', 'Password') GROUP BY AuthType
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'Status' AS "Column", Status AS Value,
       CASE lower(regexp_replace(Status, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) WHEN 'success' THEN 'Success' WHEN 'failed' THEN 'Failed' WHEN 'pending' THEN 'Pending' END AS Normalized,
       COUNT(*) AS Rows
FROM auth_log WHERE Status IS NOT NULL AND Status NOT IN ('Success', 'Failed', 'Pending') GROUP BY Status
UNION ALL
SELECT 'AuthenticationLog' AS "Table", 'RiskTag' AS "Column", RiskTag AS Value,
       CASE lower(regexp_replace(RiskTag, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High' END AS Normalized,
       COUNT(*) AS Rows
FROM auth_log WHERE RiskTag IS NOT NULL AND RiskTag NOT IN ('Low', 'Medium', 'High') GROUP BY RiskTag
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'TransactionType' AS "Column", TransactionType AS Value,
       CASE lower(regexp_replace(TransactionType, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) WHEN 'online' THEN 'Online' WHEN 'pos' THEN 'POS' WHEN 'atm' THEN 'ATM' WHEN 'transfer' THEN 'Transfer' WHEN 'refund' THEN 'Refund' END AS Normalized,
       COUNT(*) AS Rows
FROM payment WHERE TransactionType IS NOT NULL AND TransactionType NOT IN ('Online', 'POS', 'ATM', 'Transfer', 'Refund') GROUP BY TransactionType
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'Status' AS "Column", Status AS Value,
       CASE lower(regexp_replace(Status, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) WHEN 'completed' THEN 'Completed' WHEN 'pending' THEN 'Pending' WHEN 'declined' THEN 'Declined' END AS Normalized,
       COUNT(*) AS Rows
FROM payment WHERE Status IS NOT NULL AND Status NOT IN ('Completed', 'Pending', 'Declined') GROUP BY Status
UNION ALL
SELECT 'PaymentTransaction' AS "Table", 'RiskTag' AS "Column", RiskTag AS Value,
       CASE lower(regexp_replace(RiskTag, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High' END AS Normalized,
       COUNT(*) AS Rows
FROM payment WHERE RiskTag IS NOT NULL AND RiskTag NOT IN ('Low', 'Medium', 'High') GROUP BY RiskTag
UNION ALL
SELECT 'FraudAlert' AS "Table", 'Status' AS "Column", Status AS Value,
       CASE lower(regexp_replace(Status, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) WHEN 'open' THEN 'Open' WHEN 'resolved' THEN 'Resolved' WHEN 'false' THEN 'False' END AS Normalized,
       COUNT(*) AS Rows
FROM fraud_alert WHERE Status IS NOT NULL AND Status NOT IN ('Open', 'Resolved', 'False') GROUP BY Status
UNION ALL
SELECT 'FraudAlert' AS "Table", 'RiskTag' AS "Column", RiskTag AS Value,
       CASE lower(regexp_replace(RiskTag, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High' END AS Normalized,
       COUNT(*) AS Rows
FROM fraud_alert WHERE RiskTag IS NOT NULL AND RiskTag NOT IN ('Low', 'Medium', 'High') GROUP BY RiskTag
