WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
)
SELECT id, client_name, debt_amount, paid_amount, remaining_amount, term, status, load_id FROM cur WHERE status = 'NAO'
