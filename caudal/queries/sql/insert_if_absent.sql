SELECT id, min(id_envio) AS id_envio
FROM lead_forms ANTI JOIN leads USING (id)
WHERE id IS NOT NULL AND nombre IS NOT NULL AND email IS NOT NULL
GROUP BY id
