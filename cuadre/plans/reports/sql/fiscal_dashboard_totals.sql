-- uses: view_fiscal_control
SELECT (3 - grouping(anio) - grouping(actividad_economica) - grouping(estado_registro))::INT
           AS level,
       anio, actividad_economica, estado_registro, count(*) AS registros,
       coalesce(sum(total_ventas), 0)::DECIMAL(31, 5) AS total_ventas,
       coalesce(sum(total_compras), 0)::DECIMAL(31, 5) AS total_compras,
       coalesce(sum(monto_iva), 0)::DECIMAL(31, 5) AS monto_iva,
       coalesce(sum(monto_it), 0)::DECIMAL(31, 5) AS monto_it,
       coalesce(sum(total_impuestos_apagar), 0)::DECIMAL(31, 5) AS total_impuestos_apagar
FROM view_fiscal_control
GROUP BY ROLLUP (anio, actividad_economica, estado_registro)
