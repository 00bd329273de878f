WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
),
o AS (SELECT row_number() OVER (ORDER BY status ASC NULLS FIRST, remaining_amount DESC NULLS LAST, id ASC NULLS FIRST) AS position, * FROM cur)
SELECT position, client_name AS client, debt_amount, paid_amount, remaining_amount,
       coalesce(strftime(CASE WHEN regexp_full_match(term, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(term, '0000') THEN CAST(try_strptime(term, '%Y-%m-%d') AS DATE) END, '%d/%m/%Y'), CASE WHEN (CASE WHEN regexp_full_match(term, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(term, '0000') THEN CAST(try_strptime(term, '%Y-%m-%d') AS DATE) END) IS NULL AND term <> '' THEN term END, '-') AS term_text, CASE WHEN status = 'SIM' THEN 'QUITADA' ELSE 'ATIVA' END AS status_text
FROM o
