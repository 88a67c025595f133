-- Risk scores outside 0-100 in merchants and fraud alerts.
SELECT "Table", "Column", 'Range Check' AS "Check", CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS Status,
       CAST(n AS BIGINT) AS Violations
FROM (SELECT 'Merchant' AS "Table", 'RiskScore' AS "Column",
             COUNT(*) FILTER (WHERE RiskScore < 0 OR RiskScore > 100) AS n FROM merchant
      UNION ALL
      SELECT 'FraudAlert', 'RiskScore', COUNT(*) FILTER (WHERE RiskScore < 0 OR RiskScore > 100) FROM fraud_alert)
