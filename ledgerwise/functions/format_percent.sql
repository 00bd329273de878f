WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
),
p AS (SELECT id, CASE WHEN CAST(debt_amount AS DOUBLE) <= 0 THEN CASE WHEN CAST(paid_amount AS DOUBLE) > 0 THEN 100.0 ELSE 0.0 END ELSE greatest(0.0, least(100.0, CAST(paid_amount AS DOUBLE) / CAST(debt_amount AS DOUBLE) * 100.0)) END AS pct FROM cur)
SELECT id, format('{:.0f}', CAST(pct AS DOUBLE)) || '%' AS pct0, format('{:.1f}', CAST(pct AS DOUBLE)) || '%' AS pct1 FROM p
