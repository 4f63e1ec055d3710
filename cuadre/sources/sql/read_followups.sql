-- uses: current_followups, spanish_months
SELECT f.*, named_month,
       coalesce(named_month, CASE WHEN regexp_full_match(mes, '[0-9]+')
                                  THEN coalesce(TRY_CAST(mes AS INT), 99) END) AS written_month,
       CASE WHEN idresponsable IN (SELECT idpersona FROM persona) THEN idresponsable
            ELSE 1 END AS id_personal,
       CASE WHEN cancelado = 1 THEN 'aprobado' WHEN pago > 0 THEN 'enviado'
            ELSE 'borrador' END AS status
FROM current_followups f LEFT JOIN spanish_months ON lower(mes) = month_name
