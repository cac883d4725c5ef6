-- uses: winning_changes
SELECT id, status AS previous_status, coalesce(nuevo_estatus, status) AS status, applied_seq
FROM leads LEFT JOIN winning_changes USING (id)
