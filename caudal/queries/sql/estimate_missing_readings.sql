-- uses: current_readings, usable_readings
WITH levels AS (
    SELECT periodo, avg(consumo_total) AS level FROM usable_readings GROUP BY periodo
), scales AS (
    SELECT id_toma, count(*) AS measured, sum(consumo_total) / nullif(sum(level), 0) AS scale
    FROM usable_readings JOIN levels USING (periodo)
    GROUP BY id_toma
)
SELECT id_toma, periodo,
       if(id_lectura IS NULL, 'skipped', 'unusable') AS reason,
       coalesce(measured, 0) AS readings,
       level * scale AS estimated_m3
FROM (SELECT id_toma, min(periodo) AS since FROM current_readings GROUP BY id_toma)
JOIN levels ON periodo >= since
LEFT JOIN scales USING (id_toma)
LEFT JOIN current_readings USING (id_toma, periodo)
WHERE (isfinite(consumo_total) AND consumo_total >= 0) IS NOT TRUE
