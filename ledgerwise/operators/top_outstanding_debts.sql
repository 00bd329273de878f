WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
)
SELECT row_number() OVER (ORDER BY remaining_amount DESC NULLS LAST, id ASC NULLS FIRST) AS rank,
       id, client_name, debt_amount, paid_amount, remaining_amount
FROM cur
WHERE status = 'NAO'
ORDER BY remaining_amount DESC NULLS LAST, id ASC NULLS FIRST
LIMIT 10
