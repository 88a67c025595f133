-- Payments charged to a card belonging to another account.
SELECT p.TransactionID, p.AccountID, p.CardID, c.AccountID AS CardAccountID
FROM payment p JOIN card c ON p.CardID = c.CardID
WHERE p.AccountID IS DISTINCT FROM c.AccountID
