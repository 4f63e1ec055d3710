-- uses: current_purchases
SELECT rule, invoice_id, recorded, due::DECIMAL(28, 2) AS expected,
       (recorded - due)::DECIMAL(28, 2) AS difference
FROM (
    SELECT 'purchase_net' AS rule, idcompra AS invoice_id, importeneto AS recorded,
           totalfact::DECIMAL(28, 2) - coalesce(totalice, 0) - coalesce(importexecto, 0)
               - coalesce(descuentos, 0) AS due
    FROM current_purchases
    UNION ALL
    SELECT 'purchase_vat', idcompra, creditofiscal, round(importeneto::DECIMAL(28, 2) * 0.13, 2)
    FROM current_purchases
    UNION ALL
    SELECT 'sale_vat', idventa, debitofiscal, round(importetotal::DECIMAL(28, 2) * 0.13, 2)
    FROM ventaestandar
)
WHERE abs(recorded - due) > 0.01
