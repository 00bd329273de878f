SELECT id, client_name, debt_amount, paid_amount, remaining_amount, term, status, load_id
FROM ledger
WHERE load_id IS NULL OR load_id NOT IN (SELECT load_id FROM loads WHERE load_id IS NOT NULL)
