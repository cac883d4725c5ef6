-- Each delivery with a finite volume that isn't negative.
SELECT DISTINCT * FROM suministro WHERE isfinite(volumen_m3) AND volumen_m3 >= 0
