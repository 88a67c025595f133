-- Every payment row with owner, merchant, device and log attributes and the two audit flags.
SELECT p.*, a.CustomerID, m.MerchantName, m.RiskScore AS MerchantRiskScore, d.Status AS DeviceStatus,
       l.AuthType, l.Status AS AuthStatus,
       COALESCE(p.Amount > 10000000, false) AND NOT COALESCE(l.AuthType IN ('OTP', 'Biometric'), false) AS HighValueUnauth,
       COALESCE(d.Status IN ('Suspicious', 'Blocked'), false) AS UnverifiedDevice
FROM payment p
LEFT JOIN bank_account a ON p.AccountID = a.AccountID
LEFT JOIN merchant m ON p.MerchantID = m.MerchantID
LEFT JOIN device d ON p.DeviceID = d.DeviceID
LEFT JOIN (SELECT DISTINCT AuthLogID, AuthType, Status FROM auth_log) l ON p.AuthLogID = l.AuthLogID
