-- uses: current_reports
SELECT folio, alcaldia, tipo_falla, fecha_reporte, fecha_atencion, fecha_carga,
       fecha_atencion IS NULL AS is_open
FROM current_reports
