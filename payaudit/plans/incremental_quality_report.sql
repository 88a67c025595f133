-- The payment rules over the payments dated 2025-03-30, references against the full parents.
SELECT 'PaymentTransaction' AS "Table", "Column", "Check", CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS Status,
       CAST(n AS BIGINT) AS Violations
FROM (
SELECT 'Null Check' AS "Check", 'AccountID' AS "Column", (SELECT COUNT(*) FROM payment WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND AccountID IS NULL) AS n
UNION ALL
SELECT 'Null Check' AS "Check", 'MerchantID' AS "Column", (SELECT COUNT(*) FROM payment WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND MerchantID IS NULL) AS n
UNION ALL
SELECT 'Null Check' AS "Check", 'Amount' AS "Column", (SELECT COUNT(*) FROM payment WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND Amount IS NULL) AS n
UNION ALL
SELECT 'Null Check' AS "Check", 'TransactionDate' AS "Column", (SELECT COUNT(*) FROM payment WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND TransactionDate IS NULL) AS n
UNION ALL
SELECT 'Null Check' AS "Check", 'TransactionType' AS "Column", (SELECT COUNT(*) FROM payment WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND TransactionType IS NULL) AS n
UNION ALL
SELECT 'Null Check' AS "Check", 'Status' AS "Column", (SELECT COUNT(*) FROM payment WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND Status IS NULL) AS n
UNION ALL
SELECT 'Null Check' AS "Check", 'RiskTag' AS "Column", (SELECT COUNT(*) FROM payment WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND RiskTag IS NULL) AS n
UNION ALL
SELECT 'Foreign Key Integrity', 'AccountID', (SELECT COUNT(*) FROM payment p WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND p.AccountID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_account x WHERE x.AccountID = p.AccountID))
UNION ALL
SELECT 'Foreign Key Integrity', 'CardID', (SELECT COUNT(*) FROM payment p WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND p.CardID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM card x WHERE x.CardID = p.CardID))
UNION ALL
SELECT 'Foreign Key Integrity', 'MerchantID', (SELECT COUNT(*) FROM payment p WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND p.MerchantID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM merchant x WHERE x.MerchantID = p.MerchantID))
UNION ALL
SELECT 'Foreign Key Integrity', 'DeviceID', (SELECT COUNT(*) FROM payment p WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND p.DeviceID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM device x WHERE x.DeviceID = p.DeviceID))
UNION ALL
SELECT 'Foreign Key Integrity', 'AuthLogID', (SELECT COUNT(*) FROM payment p WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND p.AuthLogID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM auth_log x WHERE x.AuthLogID = p.AuthLogID))
UNION ALL
SELECT 'Allowed Values Check', 'TransactionType', (SELECT COUNT(*) FROM payment WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND TransactionType IS NOT NULL AND TransactionType NOT IN ('Online', 'POS', 'ATM', 'Transfer', 'Refund'))
UNION ALL
SELECT 'Allowed Values Check', 'Status', (SELECT COUNT(*) FROM payment WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND Status IS NOT NULL AND Status NOT IN ('Completed', 'Pending', 'Declined'))
UNION ALL
SELECT 'Allowed Values Check', 'RiskTag', (SELECT COUNT(*) FROM payment WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND RiskTag IS NOT NULL AND RiskTag NOT IN ('Low', 'Medium', 'High'))
UNION ALL
SELECT 'Width Check', 'TransactionType', (SELECT COUNT(*) FROM payment WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND length(TransactionType) > 255)
UNION ALL
SELECT 'Width Check', 'Status', (SELECT COUNT(*) FROM payment WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND length(Status) > 255)
UNION ALL
SELECT 'Width Check', 'RiskTag', (SELECT COUNT(*) FROM payment WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND length(RiskTag) > 255)
UNION ALL
SELECT 'Primary Key Check', 'TransactionID', (SELECT COUNT(*) FROM payment WHERE CAST(TransactionDate AS DATE) = DATE '2025-03-30' AND TransactionID IN (SELECT TransactionID FROM payment GROUP BY TransactionID HAVING COUNT(*) > 1))
)
