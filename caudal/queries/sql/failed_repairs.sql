-- uses: current_reports, normal_forms
WITH placed AS (
    SELECT *, normalized AS kind
    FROM current_reports JOIN normal_forms ON raw_name = tipo_falla
    WHERE has_place
)
SELECT fixed.folio, kind, fixed.fecha_atencion,
       count(*) AS repeats,
       first(again.folio ORDER BY again.fecha_reporte, again.folio) AS next_folio,
       date_diff('microsecond', fixed.fecha_atencion, min(again.fecha_reporte)) / 3.6e9 AS hours_held
FROM placed fixed JOIN placed again USING (kind)
WHERE fixed.fecha_atencion >= fixed.fecha_reporte
  AND again.fecha_reporte > fixed.fecha_atencion
  AND again.fecha_reporte <= fixed.fecha_atencion + INTERVAL 720 HOURS
  AND (fixed.este_m::DOUBLE - again.este_m) ** 2 + (fixed.norte_m::DOUBLE - again.norte_m) ** 2 <= 1e4
GROUP BY fixed.folio, kind, fixed.fecha_atencion
