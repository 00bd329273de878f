WITH hdr AS (SELECT upload_id, sheet, position, coalesce(regexp_replace(header, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), '') AS h FROM sheet_headers)
SELECT upload_id, sheet, h AS name, list_sort(list(DISTINCT position)) AS positions
FROM hdr
WHERE h IN ('Nome do cliente', 'VALOR DIVIDA', 'VALOR PAGO', 'VALOR RESTANTE', 'TERMINO DA DIVIDA', 'QUITADO')
GROUP BY upload_id, sheet, h
HAVING count(DISTINCT position) >= 2
