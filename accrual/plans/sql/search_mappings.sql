-- Mappings whose name or registrar id contains 'ltd', ignoring case.
SELECT * FROM registrar_mappings
WHERE contains(lower(registrar_name), 'ltd') OR contains(lower(registrar_id), 'ltd')
