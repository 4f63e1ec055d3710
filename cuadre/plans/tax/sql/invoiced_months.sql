-- uses: company_sales, company_purchases
SELECT idempresa, date_trunc('month', coalesce(fechacliente, fechaprov))::DATE AS periodo,
       coalesce(sum(importetotal), 0)::DECIMAL(28, 2) AS ventas,
       coalesce(sum(debitofiscal), 0)::DECIMAL(28, 2) AS debito,
       coalesce(sum(totalfact), 0)::DECIMAL(28, 2) AS compras,
       coalesce(sum(creditofiscal), 0)::DECIMAL(28, 2) AS credito
FROM (FROM company_sales UNION ALL BY NAME FROM company_purchases)
WHERE idempresa IS NOT NULL AND periodo IS NOT NULL
GROUP BY ALL
