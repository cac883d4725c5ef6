-- Each zone's last analysis of each day.
-- uses: rated_analyses
SELECT *, fecha_analisis::DATE AS run_date
FROM rated_analyses
WHERE fecha_analisis IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY alcaldia, run_date ORDER BY fecha_analisis DESC, id DESC
) = 1
