-- The zones and periods that lose more than 40% of their supply.
-- uses: zone_water_balance
SELECT * EXCLUDE (unaccounted_m3) FROM zone_water_balance WHERE round(unaccounted_pct, 6) > 40
