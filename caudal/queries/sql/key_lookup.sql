SELECT DISTINCT c.id, l.id IS NOT NULL AS found, nombre, email, status
FROM status_changes c LEFT JOIN leads l ON l.id = c.id
WHERE c.id IS NOT NULL
