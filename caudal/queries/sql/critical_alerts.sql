-- uses: rated_analyses
SELECT count(*) AS alertas_criticas FROM rated_analyses WHERE riesgo = 'Alto'
