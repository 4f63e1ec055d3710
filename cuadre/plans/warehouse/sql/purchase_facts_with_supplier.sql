-- uses: current_purchases, suppliers_without_key
SELECT idcompra AS id_fact_compra, idcompra AS id_compra_oltp,
       CAST(strftime(fechaprov, '%Y%m%d') AS INT) AS id_fecha, idempresa AS id_empresa,
       idcuenta AS id_cuenta, totalfact AS total_factura, totalice AS total_ice,
       importexecto AS importe_exento, importeneto AS importe_neto,
       creditofiscal AS credito_fiscal, descuentos, nit_proveedor, razon_social
FROM current_purchases
JOIN puntoventa USING (idpuntoventa)
JOIN suppliers_without_key
    ON nitprov = nit_proveedor
    AND lower(strip_accents(razonsocialprov)) = lower(strip_accents(razon_social))
