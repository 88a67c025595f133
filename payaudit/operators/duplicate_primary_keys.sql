-- Keys held by several rows (and the NULL key), with whether those rows are full copies.
SELECT 'Customer' AS "Table", c.k AS KeyValue, c.n AS Rows, d.nd = 1 AS Identical
FROM (SELECT CustomerID AS k, COUNT(*) AS n FROM bank_customer GROUP BY 1 HAVING COUNT(*) > 1 OR CustomerID IS NULL) c
JOIN (SELECT CustomerID AS k, COUNT(*) AS nd FROM (SELECT DISTINCT * FROM bank_customer) GROUP BY 1) d
  ON c.k IS NOT DISTINCT FROM d.k
UNION ALL
SELECT 'BankAccount' AS "Table", c.k AS KeyValue, c.n AS Rows, d.nd = 1 AS Identical
FROM (SELECT AccountID AS k, COUNT(*) AS n FROM bank_account GROUP BY 1 HAVING COUNT(*) > 1 OR AccountID IS NULL) c
JOIN (SELECT AccountID AS k, COUNT(*) AS nd FROM (SELECT DISTINCT * FROM bank_account) GROUP BY 1) d
  ON c.k IS NOT DISTINCT FROM d.k
UNION ALL
SELECT 'Card' AS "Table", c.k AS KeyValue, c.n AS Rows, d.nd = 1 AS Identical
FROM (SELECT CardID AS k, COUNT(*) AS n FROM card GROUP BY 1 HAVING COUNT(*) > 1 OR CardID IS NULL) c
JOIN (SELECT CardID AS k, COUNT(*) AS nd FROM (SELECT DISTINCT * FROM card) GROUP BY 1) d
  ON c.k IS NOT DISTINCT FROM d.k
UNION ALL
SELECT 'Merchant' AS "Table", c.k AS KeyValue, c.n AS Rows, d.nd = 1 AS Identical
FROM (SELECT MerchantID AS k, COUNT(*) AS n FROM merchant GROUP BY 1 HAVING COUNT(*) > 1 OR MerchantID IS NULL) c
JOIN (SELECT MerchantID AS k, COUNT(*) AS nd FROM (SELECT DISTINCT * FROM merchant) GROUP BY 1) d
  ON c.k IS NOT DISTINCT FROM d.k
UNION ALL
SELECT 'Device' AS "Table", c.k AS KeyValue, c.n AS Rows, d.nd = 1 AS Identical
FROM (SELECT DeviceID AS k, COUNT(*) AS n FROM device GROUP BY 1 HAVING COUNT(*) > 1 OR DeviceID IS NULL) c
JOIN (SELECT DeviceID AS k, COUNT(*) AS nd FROM (SELECT DISTINCT * FROM device) GROUP BY 1) d
  ON c.k IS NOT DISTINCT FROM d.k
UNION ALL
SELECT 'AuthenticationLog' AS "Table", c.k AS KeyValue, c.n AS Rows, d.nd = 1 AS Identical
FROM (SELECT AuthLogID AS k, COUNT(*) AS n FROM auth_log GROUP BY 1 HAVING COUNT(*) > 1 OR AuthLogID IS NULL) c
JOIN (SELECT AuthLogID AS k, COUNT(*) AS nd FROM (SELECT DISTINCT * FROM auth_log) GROUP BY 1) d
  ON c.k IS NOT DISTINCT FROM d.k
UNION ALL
SELECT 'PaymentTransaction' AS "Table", c.k AS KeyValue, c.n AS Rows, d.nd = 1 AS Identical
FROM (SELECT TransactionID AS k, COUNT(*) AS n FROM payment GROUP BY 1 HAVING COUNT(*) > 1 OR TransactionID IS NULL) c
JOIN (SELECT TransactionID AS k, COUNT(*) AS nd FROM (SELECT DISTINCT * FROM payment) GROUP BY 1) d
  ON c.k IS NOT DISTINCT FROM d.k
UNION ALL
SELECT 'FraudAlert' AS "Table", c.k AS KeyValue, c.n AS Rows, d.nd = 1 AS Identical
FROM (SELECT AlertID AS k, COUNT(*) AS n FROM fraud_alert GROUP BY 1 HAVING COUNT(*) > 1 OR AlertID IS NULL) c
JOIN (SELECT AlertID AS k, COUNT(*) AS nd FROM (SELECT DISTINCT * FROM fraud_alert) GROUP BY 1) d
  ON c.k IS NOT DISTINCT FROM d.k
