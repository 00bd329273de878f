WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
)
SELECT id, 'R$ ' || translate(format('{:,.2f}', coalesce(CAST(debt_amount AS DOUBLE), 0.0)), ',.', '.,') AS debt_text, 'R$ ' || translate(format('{:,.2f}', coalesce(CAST(paid_amount AS DOUBLE), 0.0)), ',.', '.,') AS paid_text,
       'R$ ' || translate(format('{:,.2f}', coalesce(CAST(remaining_amount AS DOUBLE), 0.0)), ',.', '.,') AS remaining_text
FROM cur
