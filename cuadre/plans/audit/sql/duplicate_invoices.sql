-- uses: company_purchases
SELECT again.idcompra, original.idcompra AS original_id, nitprov, numfact,
       coalesce(again.creditofiscal, 0) AS credit_at_risk,
       again.totalfact IS NOT DISTINCT FROM original.totalfact AS same_amount,
       (again.idempresa = original.idempresa) IS TRUE AS same_company
FROM company_purchases again JOIN company_purchases original USING (nitprov, numfact, fechaprov)
WHERE original.idcompra < again.idcompra
QUALIFY row_number() OVER (PARTITION BY again.idcompra ORDER BY original_id) = 1
