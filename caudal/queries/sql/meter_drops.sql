-- uses: usable_readings
SELECT id_toma, periodo, id_lectura, consumo_total, baseline_m3
FROM (
    SELECT *, median(consumo_total) OVER earlier AS baseline_m3
    FROM usable_readings
    WINDOW earlier AS (PARTITION BY id_toma ORDER BY periodo ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
           from_now AS (PARTITION BY id_toma ORDER BY periodo DESC)
    QUALIFY count(*) OVER earlier >= 3
        AND count(*) OVER from_now >= 2
        AND min(consumo_total) OVER from_now > 0
        AND max(consumo_total) OVER from_now < baseline_m3 / 4
)
QUALIFY row_number() OVER (PARTITION BY id_toma ORDER BY periodo) = 1
