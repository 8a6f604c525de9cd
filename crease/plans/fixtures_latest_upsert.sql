-- Latest issue of each match sheet.
SELECT * FROM fixtures QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
