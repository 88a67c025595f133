-- The rows behind the range check.
SELECT 'Merchant' AS "Table", MerchantID AS RowKey, RiskScore FROM merchant WHERE RiskScore < 0 OR RiskScore > 100
UNION ALL
SELECT 'FraudAlert', AlertID, RiskScore FROM fraud_alert WHERE RiskScore < 0 OR RiskScore > 100
