WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
)
SELECT row_number() OVER (ORDER BY status ASC NULLS FIRST, remaining_amount DESC NULLS LAST, id ASC NULLS FIRST) AS position, id, client_name, debt_amount, paid_amount, remaining_amount, term, status, load_id
FROM cur
