-- Each reservoir's latest level and its record low.
-- uses: usable_levels
SELECT reservoir_id,
       max(ts) AS latest_ts,
       first(level_pct ORDER BY ts DESC, id DESC) AS latest_pct,
       first(ts ORDER BY level_pct, ts) AS lowest_ts,
       min(level_pct) AS lowest_pct
FROM usable_levels
GROUP BY reservoir_id
