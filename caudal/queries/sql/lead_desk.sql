-- Stored and newly loaded leads, after all status changes.
-- uses: lead_intake, winning_changes
SELECT id, nombre, email, coalesce(nuevo_estatus, status) AS status, applied_seq
FROM lead_intake LEFT JOIN winning_changes USING (id)
