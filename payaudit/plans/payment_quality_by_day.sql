-- Per day: rows with a NULL, an off-list value, a dangling reference, and extra copies.
SELECT CAST(p.TransactionDate AS DATE) AS Day, COUNT(*) AS Rows,
  COUNT(*) FILTER (WHERE p.AccountID IS NULL OR p.MerchantID IS NULL OR p.Amount IS NULL OR p.TransactionDate IS NULL
                   OR p.TransactionType IS NULL OR p.Status IS NULL OR p.RiskTag IS NULL) AS RowsWithNull,
  COUNT(*) FILTER (WHERE p.TransactionType NOT IN ('Online', 'POS', 'ATM', 'Transfer', 'Refund')
                   OR p.Status NOT IN ('Completed', 'Pending', 'Declined')
                   OR p.RiskTag NOT IN ('Low', 'Medium', 'High')) AS RowsOffList,
  COUNT(*) FILTER (WHERE (p.AccountID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_account x WHERE x.AccountID = p.AccountID))
                   OR (p.CardID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM card x WHERE x.CardID = p.CardID))
                   OR (p.MerchantID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM merchant x WHERE x.MerchantID = p.MerchantID))
                   OR (p.DeviceID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM device x WHERE x.DeviceID = p.DeviceID))
                   OR (p.AuthLogID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM auth_log x WHERE x.AuthLogID = p.AuthLogID))) AS RowsOrphan,
  COUNT(*) - COUNT(DISTINCT p.TransactionID) AS ExtraCopies
FROM payment p
GROUP BY 1
