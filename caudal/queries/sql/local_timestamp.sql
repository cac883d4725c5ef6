SELECT id_envio,
       recibido_utc,
       coalesce(recibido_utc, TIMESTAMP '2026-01-15 12:00:00') - INTERVAL 6 HOURS AS fecha_registro
FROM lead_forms
