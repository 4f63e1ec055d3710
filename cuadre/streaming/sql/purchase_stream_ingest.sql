-- uses: decoded_messages
SELECT * EXCLUDE (particion, posicion, enviado, readable, invoice_day) FROM decoded_messages
