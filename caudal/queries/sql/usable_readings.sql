-- Current readings with a finite volume that isn't negative.
-- uses: current_readings
SELECT * FROM current_readings WHERE isfinite(consumo_total) AND consumo_total >= 0
