-- Whole readings above twice the median of the meter's six readings before.
-- uses: usable_readings
SELECT *, median(consumo_total) OVER earlier AS baseline_m3
FROM usable_readings
WINDOW earlier AS (PARTITION BY id_toma ORDER BY periodo ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 3 AND baseline_m3 > 0 AND consumo_total > 2 * baseline_m3
