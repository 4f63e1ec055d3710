-- uses: current_payments, dim_bank
-- After lowering, an upper-case N can only stand for ñ.
SELECT p.*, id_entidad, nombre,
       row_number() OVER (PARTITION BY iddetalle ORDER BY id_entidad) - 1 AS bank_number
FROM current_payments p
LEFT JOIN dim_bank
    ON strip_accents(replace(nfc_normalize(lower(rtrim(nit_entidad_financiera, ' '))), 'ñ', 'N'))
     = strip_accents(replace(nfc_normalize(lower(rtrim(nit, ' '))), 'ñ', 'N'))
