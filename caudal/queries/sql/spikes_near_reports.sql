-- uses: spiking_readings, current_reports
WITH matches AS (
    SELECT s.id_lectura,
           r.folio,
           (s.este_m::BIGINT - r.este_m) ** 2 + (s.norte_m::BIGINT - r.norte_m) ** 2 AS squared
    FROM spiking_readings s
    JOIN current_reports r
        ON r.fecha_reporte BETWEEN s.fecha_lectura - INTERVAL 60 DAYS
                               AND s.fecha_lectura + INTERVAL 30 DAYS
    WHERE r.has_place AND (s.este_m <> 0 OR s.norte_m <> 0) AND squared <= 100 ** 2
)
SELECT id_toma,
       periodo,
       id_lectura,
       count(folio) AS nearby_reports,
       first(folio ORDER BY squared, folio) AS nearest_folio,
       sqrt(min(squared)) AS distance_m
FROM spiking_readings LEFT JOIN matches USING (id_lectura)
GROUP BY ALL
