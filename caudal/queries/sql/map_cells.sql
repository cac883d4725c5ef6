-- uses: usable_readings, current_reports
SELECT cell_x, cell_y, coalesce(COLUMNS(['meters', 'volume_m3', 'reports', 'open_reports']), 0)
FROM (
    SELECT floor(este_m / 1000)::INT AS cell_x,
           floor(norte_m / 1000)::INT AS cell_y,
           count(DISTINCT id_toma) AS meters,
           sum(consumo_total) AS volume_m3
    FROM usable_readings
    WHERE abs(este_m::BIGINT) + abs(norte_m::BIGINT) > 0
    GROUP BY ALL
) FULL JOIN (
    SELECT floor(este_m / 1000)::INT AS cell_x,
           floor(norte_m / 1000)::INT AS cell_y,
           count(*) AS reports,
           count(*) FILTER (fecha_atencion IS NULL) AS open_reports
    FROM current_reports
    WHERE has_place
    GROUP BY ALL
) USING (cell_x, cell_y)
