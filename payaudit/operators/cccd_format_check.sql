-- Customers whose citizen ID is NULL or not twelve Unicode digits (one final line feed allowed).
SELECT 'Customer' AS "Table", 'CCCD_Passport' AS "Column", 'Format Check' AS "Check",
       CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS Status,
       CASE WHEN n > 0 THEN CAST(n AS VARCHAR) || ' invalid CCCD formats found' ELSE 'All CCCDs valid' END AS Details,
       CAST(n AS BIGINT) AS Violations
FROM (SELECT COUNT(*) FILTER (WHERE CCCD_Passport IS NULL
                              OR NOT regexp_full_match(CCCD_Passport, '\p{Nd}{12}\n?')) AS n
      FROM bank_customer)
