-- uses: latest_analyses
SELECT *
FROM (
    SELECT alcaldia,
           row_number() OVER largest_first AS priority,
           deviation AS m3_exceso,
           sum(deviation) OVER largest_first AS cumulative_m3,
           100 * cumulative_m3 / sum(deviation) OVER () AS cumulative_pct
    FROM latest_analyses
    WHERE deviation > 0
    WINDOW largest_first AS (ORDER BY deviation DESC, alcaldia)
)
QUALIFY lag(cumulative_pct, 1, 0) OVER (ORDER BY priority) < 80
