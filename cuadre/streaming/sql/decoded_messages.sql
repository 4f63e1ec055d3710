SELECT particion, posicion, enviado, body IS NOT NULL AS readable,
       TRY_CAST(regexp_extract(body -> 'idcompra', '^-?\d+$') AS BIGINT) AS idcompra,
       TRY_CAST(regexp_extract(body -> 'idPuntoVenta', '^-?\d+$') AS BIGINT) AS idPuntoVenta,
       TRY_CAST(regexp_extract(body -> 'nitProv', '^-?\d+$') AS BIGINT) AS nitProv,
       body ->> 'razonSocialProv' AS razonSocialProv,
       TRY_CAST(regexp_extract(body -> 'numfact', '^-?\d+$') AS BIGINT) AS numfact,
       body ->> 'fechaProv' AS fechaProv,
       TRY_CAST(regexp_extract(body -> 'totalFact', '^[-\d].*') AS DOUBLE) AS totalFact,
       TRY_CAST(regexp_extract(body -> 'importeNeto', '^[-\d].*') AS DOUBLE) AS importeNeto,
       TRY_CAST(regexp_extract(body -> 'creditoFiscal', '^[-\d].*') AS DOUBLE) AS creditoFiscal,
       CASE WHEN length(fechaProv) = 10 AND TRY_CAST(fechaProv AS DATE)::TEXT = fechaProv
            THEN TRY_CAST(fechaProv AS DATE) END AS invoice_day
FROM (
    SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body
    FROM (SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS parsed FROM mensajes_compra)
)
