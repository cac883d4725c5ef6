-- uses: rated_analyses
SELECT coalesce(sum(deviation), 0) AS m3_totales,
       coalesce(sum(deviation) FILTER (deviation > 0), 0) AS m3_exceso
FROM rated_analyses
