WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
),
o AS (SELECT row_number() OVER (ORDER BY status ASC NULLS FIRST, remaining_amount DESC NULLS LAST, id ASC NULLS FIRST) AS position, * FROM cur)
SELECT position, id, replace(replace(replace(replace(replace(client_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS client,
       'R$ ' || translate(format('{:,.2f}', coalesce(CAST(debt_amount AS DOUBLE), 0.0)), ',.', '.,') AS debt_text, 'R$ ' || translate(format('{:,.2f}', coalesce(CAST(paid_amount AS DOUBLE), 0.0)), ',.', '.,') AS paid_text, 'R$ ' || translate(format('{:,.2f}', coalesce(CAST(remaining_amount AS DOUBLE), 0.0)), ',.', '.,') AS remaining_text,
       format('{:.0f}', CAST(CASE WHEN CAST(debt_amount AS DOUBLE) <= 0 THEN CASE WHEN CAST(paid_amount AS DOUBLE) > 0 THEN 100.0 ELSE 0.0 END ELSE greatest(0.0, least(100.0, CAST(paid_amount AS DOUBLE) / CAST(debt_amount AS DOUBLE) * 100.0)) END AS DOUBLE)) || '%' AS pct_text,
       coalesce(strftime(CASE WHEN regexp_full_match(term, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(term, '0000') THEN CAST(try_strptime(term, '%Y-%m-%d') AS DATE) END, '%d/%m/%Y'), CASE WHEN (CASE WHEN regexp_full_match(term, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(term, '0000') THEN CAST(try_strptime(term, '%Y-%m-%d') AS DATE) END) IS NULL AND term <> '' THEN term END, '-') AS term_text,
       CASE WHEN status = 'SIM' THEN '✓ Quitada' ELSE '● Ativa' END AS status_label
FROM o
