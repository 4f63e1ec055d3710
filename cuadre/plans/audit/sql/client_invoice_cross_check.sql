-- uses: current_purchases, current_companies, company_sales
SELECT idcompra, nitprov, p.numfact, creditofiscal, count(s.idventa) AS matches,
       CASE WHEN count(s.idventa) = 0 THEN 'no_sale'
            WHEN bool_or(importetotal = totalfact) THEN 'confirmed'
            ELSE 'amount_differs' END AS status,
       coalesce(min(s.idventa) FILTER (importetotal = totalfact), min(s.idventa)) AS idventa
FROM current_purchases p
LEFT JOIN (FROM company_sales JOIN current_companies USING (idempresa)) s
    ON s.nit = nitprov AND s.numfact = p.numfact
WHERE nitprov IN (SELECT nit FROM current_companies)
GROUP BY idcompra, nitprov, p.numfact, creditofiscal
