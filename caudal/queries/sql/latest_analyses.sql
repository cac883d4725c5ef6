-- Each zone's most recent analysis.
-- uses: rated_analyses
SELECT *
FROM rated_analyses
QUALIFY row_number() OVER (
    PARTITION BY alcaldia ORDER BY fecha_analisis DESC NULLS LAST, id DESC
) = 1
