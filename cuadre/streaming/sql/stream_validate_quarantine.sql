-- uses: decoded_messages
SELECT particion, posicion, idcompra,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN idcompra IS NULL THEN 'no_id'
            WHEN nitProv IS NULL OR razonSocialProv IS NULL THEN 'no_supplier'
            WHEN invoice_day IS NULL THEN 'bad_date'
            WHEN totalFact IS NULL OR importeNeto IS NULL OR creditoFiscal IS NULL THEN 'no_amount'
            WHEN idPuntoVenta IN (SELECT idpuntoventa FROM puntoventa) THEN 'ok'
            ELSE 'unknown_point_of_sale' END AS verdict
FROM decoded_messages
