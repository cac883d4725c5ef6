-- The last loaded version of each fault report.
SELECT *, coalesce(abs(este_m::BIGINT) + abs(norte_m::BIGINT) > 0, false) AS has_place
FROM reportes
QUALIFY row_number() OVER (PARTITION BY folio ORDER BY fecha_carga DESC) = 1
