-- uses: assets_with_life
SELECT unidad, idcuenta, estado_fisico, count(*) AS activos,
       coalesce(sum(costo), 0)::DECIMAL(28, 2) AS valor_total,
       (coalesce(sum(written_off), 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2)
           AS depreciacion_acumulada,
       (valor_total - depreciacion_acumulada)::DECIMAL(28, 2) AS costo_neto
FROM (
    SELECT *, date_diff('month', fecha_alta, DATE '2025-12-31') AS age,
           sign(cents) * ((2 * abs(cents) * if(age > life, life, age) + life) // (2 * life))
               AS written_off
    FROM assets_with_life
    WHERE fecha_alta IS NULL OR fecha_alta <= DATE '2025-12-31'
)
GROUP BY unidad, idcuenta, estado_fisico
