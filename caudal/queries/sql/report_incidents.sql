-- uses: current_reports
WITH RECURSIVE links AS (
    SELECT a.folio, b.folio AS other
    FROM current_reports a
    JOIN current_reports b
        ON b.fecha_reporte BETWEEN a.fecha_reporte - INTERVAL 72 HOURS
                               AND a.fecha_reporte + INTERVAL 72 HOURS
    WHERE a.has_place AND b.has_place
      AND (a.este_m::BIGINT - b.este_m) ** 2 + (a.norte_m::BIGINT - b.norte_m) ** 2 <= 100 ** 2
), reached(folio, other) AS (
    SELECT folio, folio FROM current_reports
    UNION
    SELECT r.folio, l.other FROM reached r JOIN links l ON l.folio = r.other
)
SELECT r.folio,
       min(other) AS incident_id,
       count(*) AS incident_reports,
       min(fecha_reporte) AS incident_start
FROM reached r JOIN current_reports c ON c.folio = r.other
GROUP BY r.folio
