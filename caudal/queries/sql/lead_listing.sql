SELECT id, upper(nombre) AS nombre, status, replace(status, ' ', '') AS status_slug, email, mensaje
FROM leads
