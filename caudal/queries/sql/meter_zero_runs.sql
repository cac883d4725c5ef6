-- uses: current_readings
WITH placed AS (
    SELECT *,
           consumo_total = 0 AND lag(consumo_total) OVER history = 0
               AND date_diff('month', lag(periodo) OVER history, periodo) = 2 AS continues
    FROM current_readings
    WINDOW history AS (PARTITION BY id_toma ORDER BY periodo)
), numbered AS (
    SELECT *,
           count(*) FILTER (continues IS NOT TRUE)
               OVER (PARTITION BY id_toma ORDER BY periodo) AS run
    FROM placed
), runs AS (
    SELECT id_toma, min(periodo) AS first_period, max(periodo) AS last_period, count(*) AS periods
    FROM numbered
    GROUP BY id_toma, run
    HAVING count(*) >= 3
)
SELECT *,
       (SELECT arg_max(consumo_total, periodo) FROM current_readings r
        WHERE r.id_toma = runs.id_toma AND periodo < first_period
          AND isfinite(consumo_total) AND consumo_total > 0) AS previous_m3
FROM runs
