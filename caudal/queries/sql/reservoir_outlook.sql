-- uses: cutoff_levels
SELECT reservoir_id,
       count(*) AS years_measured,
       max(cutoff_year) AS latest_year,
       arg_max(level_pct, cutoff_year) AS latest_pct,
       regr_slope(level_pct, cutoff_year) AS points_per_year,
       CASE WHEN latest_pct <= 20 THEN 0
            WHEN round(points_per_year, 9) < 0 THEN (20 - latest_pct) / points_per_year
       END AS years_to_floor
FROM cutoff_levels
GROUP BY reservoir_id
HAVING count(*) >= 3
