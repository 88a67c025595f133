-- The customers behind the format check.
SELECT CustomerID, CCCD_Passport FROM bank_customer
WHERE CCCD_Passport IS NULL OR NOT regexp_full_match(CCCD_Passport, '\p{Nd}{12}\n?')
