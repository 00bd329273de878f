WITH p AS (
  SELECT client_name, debt_amount, paid_amount, remaining_amount, term, status, count(*) AS n FROM ledger
  WHERE load_id = (SELECT load_id FROM loads ORDER BY load_id DESC LIMIT 1 OFFSET 1)
  GROUP BY client_name, debt_amount, paid_amount, remaining_amount, term, status
),
c AS (
  SELECT client_name, debt_amount, paid_amount, remaining_amount, term, status, count(*) AS n FROM ledger
  WHERE load_id = (SELECT max(load_id) FROM loads)
  GROUP BY client_name, debt_amount, paid_amount, remaining_amount, term, status
)
SELECT coalesce(p.client_name, c.client_name) AS client_name, coalesce(p.debt_amount, c.debt_amount) AS debt_amount, coalesce(p.paid_amount, c.paid_amount) AS paid_amount, coalesce(p.remaining_amount, c.remaining_amount) AS remaining_amount, coalesce(p.term, c.term) AS term, coalesce(p.status, c.status) AS status,
       coalesce(p.n, 0) AS previous_copies, coalesce(c.n, 0) AS current_copies
FROM p FULL OUTER JOIN c ON p.client_name IS NOT DISTINCT FROM c.client_name AND p.debt_amount IS NOT DISTINCT FROM c.debt_amount AND p.paid_amount IS NOT DISTINCT FROM c.paid_amount AND p.remaining_amount IS NOT DISTINCT FROM c.remaining_amount AND p.term IS NOT DISTINCT FROM c.term AND p.status IS NOT DISTINCT FROM c.status
WHERE coalesce(p.n, 0) <> coalesce(c.n, 0)
