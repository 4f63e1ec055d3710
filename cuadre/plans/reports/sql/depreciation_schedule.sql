-- uses: assets_with_life
SELECT idactivo, anio, meses,
       (acumulada - lag(acumulada, 1, 0) OVER (PARTITION BY idactivo ORDER BY anio))
           ::DECIMAL(18, 2) AS depreciacion,
       acumulada, (costo - acumulada)::DECIMAL(18, 2) AS valor_neto
FROM (
    SELECT idactivo, costo, year(fecha_alta + to_months(nth::INT))::INT AS anio,
           count(*)::INT AS meses,
           ((sign(cents) * ((2 * abs(cents) * max(nth) + life) // (2 * life)))::DECIMAL(30, 0)
               * 0.01)::DECIMAL(18, 2) AS acumulada
    FROM (SELECT *, unnest(generate_series(1, life)) AS nth FROM assets_with_life)
    WHERE costo IS NOT NULL AND fecha_alta IS NOT NULL
    GROUP BY idactivo, costo, cents, life, anio
)
