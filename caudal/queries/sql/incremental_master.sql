-- uses: build_master, zone_keys
SELECT m.*,
       (SELECT count(*) FROM consumo JOIN zone_keys USING (alcaldia)
        WHERE zone_key = m.alcaldia AND fecha_carga >= '2025-07-01') AS new_consumo_rows,
       (SELECT count(*) FROM reportes JOIN zone_keys USING (alcaldia)
        WHERE zone_key = m.alcaldia AND fecha_carga >= '2025-07-01') AS new_report_rows
FROM build_master m
