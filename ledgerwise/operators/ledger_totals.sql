WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
)
SELECT CAST(coalesce(sum(debt_amount), 0) AS DECIMAL(38,6)) AS total_debt,
       CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(38,6)) AS total_paid,
       CAST(coalesce(sum(remaining_amount), 0) AS DECIMAL(38,6)) AS total_remaining
FROM cur
