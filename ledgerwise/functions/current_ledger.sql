WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
)
SELECT id, client_name, debt_amount, paid_amount, remaining_amount,
       CASE WHEN regexp_full_match(term, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(term, '0000') THEN CAST(try_strptime(term, '%Y-%m-%d') AS DATE) END AS term_date, CASE WHEN (CASE WHEN regexp_full_match(term, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(term, '0000') THEN CAST(try_strptime(term, '%Y-%m-%d') AS DATE) END) IS NULL AND term <> '' THEN term END AS term_note,
       CASE WHEN status = 'NAO' THEN 'NÃO' ELSE status END AS status
FROM cur
