WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
)
SELECT id, CASE WHEN status = 'SIM' THEN 'QUITADA' ELSE 'ATIVA' END AS upper, CASE WHEN status = 'SIM' THEN 'Quitada' ELSE 'Ativa' END AS title,
       CASE WHEN status = 'SIM' THEN '✓ Quitada' ELSE '● Ativa' END AS symbol
FROM cur
