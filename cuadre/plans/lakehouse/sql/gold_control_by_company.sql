-- uses: current_followups, current_companies
SELECT razonsocial AS empresa, ano, mes,
       coalesce(sum(ventas), 0)::DOUBLE AS total_ventas,
       coalesce(sum(compras), 0)::DOUBLE AS total_compras,
       coalesce(sum(iva), 0)::DOUBLE AS total_iva, coalesce(sum(it), 0)::DOUBLE AS total_it,
       coalesce(sum(total), 0)::DOUBLE AS monto_total_impuestos
FROM current_followups LEFT JOIN current_companies USING (idempresa)
GROUP BY ALL
