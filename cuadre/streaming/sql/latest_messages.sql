-- uses: decoded_messages
SELECT * FROM decoded_messages
WHERE idcompra IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY idcompra
                           ORDER BY enviado DESC, particion DESC, posicion DESC) = 1
