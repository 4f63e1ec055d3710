-- uses: current_purchases
SELECT idcompra, idpuntoventa AS idPuntoVenta, nitprov AS nitProv,
       razonsocialprov AS razonSocialProv, numfact, fechaprov::TEXT AS fechaProv,
       totalfact::DOUBLE AS totalFact, importeneto::DOUBLE AS importeNeto,
       creditofiscal::DOUBLE AS creditoFiscal
FROM current_purchases
