-- uses: build_master
SELECT alcaldia, consumo_per_capita, densidad_poblacional, total_reportes::DOUBLE AS total_reportes
FROM build_master
