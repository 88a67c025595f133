-- Payments whose stored RiskTag contradicts High-exactly-above-10,000,000.
SELECT TransactionID, Amount, RiskTag, Amount > 10000000 AS ExpectedHigh
FROM payment
WHERE Amount IS NOT NULL AND RiskTag IS NOT NULL
  AND CASE WHEN Amount > 10000000 THEN RiskTag <> 'High' ELSE RiskTag NOT IN ('Low', 'Medium') END
