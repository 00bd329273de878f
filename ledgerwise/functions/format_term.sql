SELECT id, load_id, coalesce(strftime(CASE WHEN regexp_full_match(term, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(term, '0000') THEN CAST(try_strptime(term, '%Y-%m-%d') AS DATE) END, '%d/%m/%Y'), CASE WHEN (CASE WHEN regexp_full_match(term, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(term, '0000') THEN CAST(try_strptime(term, '%Y-%m-%d') AS DATE) END) IS NULL AND term <> '' THEN term END, '-') AS term_text FROM ledger
