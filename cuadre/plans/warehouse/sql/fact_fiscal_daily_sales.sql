-- uses: company_sales
SELECT last_sale AS id_registro_oltp, CAST(strftime(fechacliente, '%Y%m%d') AS INT) AS id_fecha,
       coalesce(idempresa, 1) AS id_empresa, person AS id_personal,
       TRY_CAST(gross AS DECIMAL(18, 5)) AS total_ventas, zero AS total_compras,
       TRY_CAST(vat AS DECIMAL(18, 5)) AS monto_iva,
       TRY_CAST(gross * 0.03 AS DECIMAL(18, 5)) AS monto_it,
       zero AS saldo_iva, zero AS saldo_iue, zero AS monto_comision,
       TRY_CAST(gross AS DECIMAL(18, 5)) AS monto_total, 'aprobado' AS estado_registro
FROM (
    SELECT fechacliente, idempresa, coalesce(idpersona, 1) AS person, max(idventa) AS last_sale,
           coalesce(sum(importetotal), 0) AS gross, coalesce(sum(debitofiscal), 0) AS vat,
           CAST(0 AS DECIMAL(18, 5)) AS zero
    FROM company_sales LEFT JOIN persona ON idpersona = idresponsable
    WHERE fechacliente IS NOT NULL
    GROUP BY ALL
)
