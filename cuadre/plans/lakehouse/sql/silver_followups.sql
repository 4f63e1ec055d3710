-- uses: current_followups
SELECT * REPLACE (coalesce(ventas, 0)::DOUBLE AS ventas, coalesce(compras, 0)::DOUBLE AS compras,
                  coalesce(iva, 0)::DOUBLE AS iva, coalesce(it, 0)::DOUBLE AS it,
                  coalesce(total, 0)::DOUBLE AS total)
FROM current_followups
