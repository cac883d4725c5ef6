-- uses: insert_if_absent, local_timestamp
SELECT DISTINCT id, nombre, email, empresa, interes, mensaje,
       coalesce(status, 'Nuevo') AS status, fecha_registro
FROM lead_forms JOIN insert_if_absent USING (id, id_envio) JOIN local_timestamp USING (id_envio)
