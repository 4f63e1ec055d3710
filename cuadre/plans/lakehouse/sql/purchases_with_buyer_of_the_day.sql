-- uses: company_purchases, company_history
SELECT idcompra, fechaprov, totalfact, p.idempresa, razonsocial, nit, direccionfiscal
FROM company_purchases p
LEFT JOIN company_history h
    ON h.idempresa = p.idempresa AND valid_from::DATE <= fechaprov
    AND (valid_to IS NULL OR valid_to::DATE > fechaprov)
