-- Each cited log takes the smallest TransactionID citing it; other rows keep theirs.
SELECT l.AuthLogID, l.CustomerID, COALESCE(u.TransactionID, l.TransactionID) AS TransactionID, l.AuthType,
       l.AuthDate, l.Status, l.OTPCode, l.BiometricData, l.DeviceID, l.RiskTag
FROM auth_log l
LEFT JOIN (SELECT AuthLogID, MIN(TransactionID) AS TransactionID FROM payment
           WHERE AuthLogID IS NOT NULL GROUP BY AuthLogID) u ON l.AuthLogID = u.AuthLogID
