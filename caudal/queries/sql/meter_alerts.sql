-- Records from 2025 on that exceed twice their meter's earlier median.
-- uses: usable_readings
SELECT DISTINCT id_lectura, id_toma, periodo, consumo_total, baseline_m3
FROM consumo
JOIN (
    SELECT id_toma, median(consumo_total) AS baseline_m3
    FROM usable_readings
    WHERE periodo < '2025-01-01'
    GROUP BY id_toma
    HAVING count(*) >= 3 AND baseline_m3 > 0
) USING (id_toma)
WHERE periodo >= '2025-01-01' AND isfinite(consumo_total) AND consumo_total > 2 * baseline_m3
