-- The standard schedule, one row per block.
SELECT *
FROM (
    VALUES ('DOMESTICO', 0, 30, 6), ('DOMESTICO', 30, 100, 15), ('DOMESTICO', 100, 250, 28),
           ('DOMESTICO', 250, NULL, 40), ('MIXTO', 0, 50, 12), ('MIXTO', 50, 150, 24),
           ('MIXTO', 150, NULL, 42), ('NO DOMESTICO', 0, 200, 30), ('NO DOMESTICO', 200, NULL, 55)
) AS blocks(normalized, lower_m3, upper_m3, price)
