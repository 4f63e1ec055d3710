-- uses: company_purchases, current_companies
SELECT DISTINCT c.idempresa AS seller, p.idempresa AS buyer, year(fechaprov) AS anio
FROM company_purchases p JOIN current_companies c ON c.nit = p.nitprov
WHERE c.idempresa <> p.idempresa AND p.idempresa IN (SELECT idempresa FROM empresa)
