-- uses: read_followups
SELECT *, rank() OVER (PARTITION BY ano ORDER BY comision DESC) AS puesto
FROM (
    SELECT id_personal, ano, count(DISTINCT idempresa) AS empresas,
           count(*) FILTER (status = 'aprobado') AS aprobados,
           count(*) FILTER (status = 'enviado') AS enviados,
           count(*) FILTER (status = 'borrador') AS borradores,
           coalesce(sum(comision), 0)::DECIMAL(31, 5) AS comision
    FROM read_followups
    GROUP BY ALL
)
