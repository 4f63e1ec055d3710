-- uses: stream_validate_quarantine
WITH held AS (
    SELECT particion, posicion, verdict AS old_verdict,
           if(verdict = 'unreadable', NULL, TRY_CAST(try(decode(payload)) AS JSON)) AS body
    FROM stream_validate_quarantine JOIN mensajes_compra USING (particion, posicion)
    WHERE verdict <> 'ok'
), members AS (
    SELECT *, [own FOR own IN json_keys(body) IF lower(own) = lower(field)] AS alike,
           body -> if(len(alike) = 1, alike[1], field) AS written,
           TRY_CAST(trim(regexp_extract(written, '^(-?\d+|"\d+")$'), '"') AS BIGINT) AS whole,
           TRY_CAST(trim(regexp_extract(written, '^([-\d].*|"(Bs )?-?\d+(\.\d+)?")$'), '"Bs ')
                    AS DOUBLE) AS amount,
           written ->> '$' AS text,
           regexp_replace(text, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1') AS turned,
           length(turned) = 10 AND TRY_CAST(turned AS DATE)::TEXT = turned AS is_day
    FROM held, unnest(['idcompra', 'idPuntoVenta', 'nitProv', 'razonSocialProv', 'numfact',
                       'fechaProv', 'totalFact', 'importeNeto', 'creditoFiscal']) fields(field)
), repaired AS (
    SELECT particion, posicion, old_verdict,
           bool_or(is_day) FILTER (field = 'fechaProv') AS dated,
           max(whole) FILTER (field = 'idcompra') AS idcompra,
           max(whole) FILTER (field = 'idPuntoVenta') AS idPuntoVenta,
           max(whole) FILTER (field = 'nitProv') AS nitProv,
           max(text) FILTER (field = 'razonSocialProv') AS razonSocialProv,
           max(whole) FILTER (field = 'numfact') AS numfact,
           max(if(is_day, turned, text)) FILTER (field = 'fechaProv') AS fechaProv,
           max(amount) FILTER (field = 'totalFact') AS totalFact,
           max(amount) FILTER (field = 'importeNeto') AS importeNeto,
           max(amount) FILTER (field = 'creditoFiscal') AS creditoFiscal
    FROM members
    GROUP BY ALL
)
SELECT particion, posicion, old_verdict,
       CASE WHEN old_verdict = 'unreadable' THEN 'unreadable'
            WHEN idcompra IS NULL THEN 'no_id'
            WHEN nitProv IS NULL OR razonSocialProv IS NULL THEN 'no_supplier'
            WHEN dated IS NOT TRUE THEN 'bad_date'
            WHEN totalFact + importeNeto + creditoFiscal IS NULL THEN 'no_amount'
            WHEN idPuntoVenta IN (SELECT idpuntoventa FROM puntoventa) THEN 'ok'
            ELSE 'unknown_point_of_sale' END AS new_verdict,
       * EXCLUDE (particion, posicion, old_verdict, dated)
FROM repaired
