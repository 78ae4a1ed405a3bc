-- All mappings by name ignoring case and trailing spaces, then as stored, then id.
SELECT CAST(row_number() OVER (ORDER BY lower(rtrim(registrar_name, ' ')), registrar_name, id) AS INTEGER) AS position, *
FROM registrar_mappings
