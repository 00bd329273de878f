WITH hdr AS (
  SELECT upload_id, sheet, position, coalesce(regexp_replace(header, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), '') AS h
  FROM sheet_headers
),
lay AS (
  SELECT upload_id, sheet,
    count(DISTINCT position) FILTER (WHERE h = 'Nome do cliente') AS n_client_name,
    CASE WHEN count(DISTINCT position) FILTER (WHERE h = 'Nome do cliente') = 1 THEN min(position) FILTER (WHERE h = 'Nome do cliente') END AS p_client_name,
    count(DISTINCT position) FILTER (WHERE h = 'VALOR DIVIDA') AS n_debt_amount,
    CASE WHEN count(DISTINCT position) FILTER (WHERE h = 'VALOR DIVIDA') = 1 THEN min(position) FILTER (WHERE h = 'VALOR DIVIDA') END AS p_debt_amount,
    count(DISTINCT position) FILTER (WHERE h = 'VALOR PAGO') AS n_paid_amount,
    CASE WHEN count(DISTINCT position) FILTER (WHERE h = 'VALOR PAGO') = 1 THEN min(position) FILTER (WHERE h = 'VALOR PAGO') END AS p_paid_amount,
    count(DISTINCT position) FILTER (WHERE h = 'VALOR RESTANTE') AS n_remaining_amount,
    CASE WHEN count(DISTINCT position) FILTER (WHERE h = 'VALOR RESTANTE') = 1 THEN min(position) FILTER (WHERE h = 'VALOR RESTANTE') END AS p_remaining_amount,
    count(DISTINCT position) FILTER (WHERE h = 'TERMINO DA DIVIDA') AS n_term,
    CASE WHEN count(DISTINCT position) FILTER (WHERE h = 'TERMINO DA DIVIDA') = 1 THEN min(position) FILTER (WHERE h = 'TERMINO DA DIVIDA') END AS p_term,
    count(DISTINCT position) FILTER (WHERE h = 'QUITADO') AS n_status,
    CASE WHEN count(DISTINCT position) FILTER (WHERE h = 'QUITADO') = 1 THEN min(position) FILTER (WHERE h = 'QUITADO') END AS p_status
  FROM hdr GROUP BY upload_id, sheet
),
m AS (SELECT upload_id, sheet, list_filter([CASE WHEN n_client_name = 0 THEN 'Nome do cliente' END, CASE WHEN n_debt_amount = 0 THEN 'VALOR DIVIDA' END, CASE WHEN n_paid_amount = 0 THEN 'VALOR PAGO' END, CASE WHEN n_remaining_amount = 0 THEN 'VALOR RESTANTE' END, CASE WHEN n_term = 0 THEN 'TERMINO DA DIVIDA' END, CASE WHEN n_status = 0 THEN 'QUITADO' END], lambda x: x IS NOT NULL) AS missing FROM lay)
SELECT upload_id, sheet, missing FROM m WHERE len(missing) > 0
