-- Payment rows breaking at least one payment rule, with every rule they break.
SELECT * FROM (
  SELECT p.*, list_sort(list_distinct(list_filter([
    CASE WHEN p.AccountID IS NULL THEN 'null:AccountID' END,
    CASE WHEN p.MerchantID IS NULL THEN 'null:MerchantID' END,
    CASE WHEN p.Amount IS NULL THEN 'null:Amount' END,
    CASE WHEN p.TransactionDate IS NULL THEN 'null:TransactionDate' END,
    CASE WHEN p.TransactionType IS NULL THEN 'null:TransactionType' END,
    CASE WHEN p.Status IS NULL THEN 'null:Status' END,
    CASE WHEN p.RiskTag IS NULL THEN 'null:RiskTag' END,
    CASE WHEN p.TransactionType IS NOT NULL AND p.TransactionType NOT IN ('Online', 'POS', 'ATM', 'Transfer', 'Refund') THEN 'value:TransactionType' END,
    CASE WHEN p.Status IS NOT NULL AND p.Status NOT IN ('Completed', 'Pending', 'Declined') THEN 'value:Status' END,
    CASE WHEN p.RiskTag IS NOT NULL AND p.RiskTag NOT IN ('Low', 'Medium', 'High') THEN 'value:RiskTag' END,
    CASE WHEN p.AccountID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_account x WHERE x.AccountID = p.AccountID) THEN 'orphan:AccountID' END,
    CASE WHEN p.CardID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM card x WHERE x.CardID = p.CardID) THEN 'orphan:CardID' END,
    CASE WHEN p.MerchantID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM merchant x WHERE x.MerchantID = p.MerchantID) THEN 'orphan:MerchantID' END,
    CASE WHEN p.DeviceID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM device x WHERE x.DeviceID = p.DeviceID) THEN 'orphan:DeviceID' END,
    CASE WHEN p.AuthLogID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM auth_log x WHERE x.AuthLogID = p.AuthLogID) THEN 'orphan:AuthLogID' END,
    CASE WHEN length(p.TransactionType) > 255 THEN 'width:TransactionType' END,
    CASE WHEN length(p.Status) > 255 THEN 'width:Status' END,
    CASE WHEN length(p.RiskTag) > 255 THEN 'width:RiskTag' END], lambda x: x IS NOT NULL))) AS Reasons
  FROM payment p
) WHERE len(Reasons) > 0
