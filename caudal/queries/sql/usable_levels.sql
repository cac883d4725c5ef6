-- Reservoir readings with a time, a stored volume and a capacity.
SELECT *, 100 * stored_m3 / capacity_m3 AS level_pct
FROM reservoir_readings
WHERE ts IS NOT NULL
  AND isfinite(stored_m3) AND stored_m3 >= 0
  AND isfinite(capacity_m3) AND capacity_m3 > 0
