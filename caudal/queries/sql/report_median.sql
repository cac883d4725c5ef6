-- uses: build_master
SELECT count(*) AS zones, median(total_reportes) AS median_reports FROM build_master
