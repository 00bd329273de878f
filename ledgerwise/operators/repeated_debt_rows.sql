WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
)
SELECT client_name, debt_amount, paid_amount, remaining_amount, term, status, count(*) AS copies, list_sort(list(id)) AS ids
FROM cur
GROUP BY client_name, debt_amount, paid_amount, remaining_amount, term, status
HAVING count(*) >= 2
