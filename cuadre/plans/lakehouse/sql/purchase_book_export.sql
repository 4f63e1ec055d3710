-- uses: company_purchases
SELECT coalesce(strftime(fechaprov, '%Y-%m'), 'sin_fecha') AS period, count(*) AS invoices,
       count(DISTINCT idempresa) AS companies, count(*) - count(razonsocialprov) AS unnamed,
       coalesce(sum(length(razonsocialprov)), 0)::BIGINT AS name_chars,
       coalesce(sum(totalfact), 0)::DECIMAL(28, 2) AS total,
       coalesce(sum(creditofiscal), 0)::DECIMAL(28, 2) AS credit
FROM company_purchases
GROUP BY ALL
