-- Each id's valid status change with the highest number.
SELECT id, max(seq) AS applied_seq, arg_max(nuevo_estatus, seq) AS nuevo_estatus
FROM status_changes
WHERE nuevo_estatus IN ('Nuevo', 'En Seguimiento', 'Atendido')
GROUP BY id
