WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
),
g AS (
  SELECT client_name, debt_amount, paid_amount, remaining_amount, term, status, count(*) AS copies
  FROM cur
  GROUP BY client_name, debt_amount, paid_amount, remaining_amount, term, status
  HAVING count(*) >= 2
)
SELECT c.client_name, c.debt_amount, c.paid_amount, c.remaining_amount, c.term, c.status, g.copies, c.id
FROM cur c
JOIN g ON c.client_name IS NOT DISTINCT FROM g.client_name AND c.debt_amount IS NOT DISTINCT FROM g.debt_amount
  AND c.paid_amount IS NOT DISTINCT FROM g.paid_amount AND c.remaining_amount IS NOT DISTINCT FROM g.remaining_amount
  AND c.term IS NOT DISTINCT FROM g.term AND c.status IS NOT DISTINCT FROM g.status
