-- uses: lead_status_update
SELECT coalesce(strftime(fecha_registro, '%Y-%m'), 'unknown') AS registration_month,
       coalesce(nullif(trim(lower(l.interes), ' '), ''), 'unknown') AS interes,
       count(*) AS leads,
       count(*) FILTER (u.status = 'Nuevo') AS nuevo,
       count(*) FILTER (u.status = 'En Seguimiento') AS en_seguimiento,
       count(*) FILTER (u.status = 'Atendido') AS atendido,
       count(*) - nuevo - en_seguimiento - atendido AS otro
FROM leads l JOIN lead_status_update u USING (id)
GROUP BY 1, 2
