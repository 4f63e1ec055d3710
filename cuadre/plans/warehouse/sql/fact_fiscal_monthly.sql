-- uses: read_followups, dim_calendar
SELECT idsgto AS id_registro_oltp, id_fecha, coalesce(idempresa, 1) AS id_empresa, id_personal,
       coalesce(ventas, 0) AS total_ventas, coalesce(compras, 0) AS total_compras,
       coalesce(iva, 0) AS monto_iva, coalesce(it, 0) AS monto_it,
       coalesce(saldoiva, 0) AS saldo_iva, coalesce(saldoiue, 0) AS saldo_iue,
       coalesce(comision, 0) AS monto_comision, coalesce(total, 0) AS monto_total,
       status AS estado_registro
FROM read_followups
JOIN dim_calendar c ON c.anio = ano AND c.mes = coalesce(written_month, 1) AND day(c.fecha) = 1
