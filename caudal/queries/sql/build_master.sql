-- uses: fill_mean, fill_zero
SELECT m.* REPLACE (z.total_reportes AS total_reportes)
FROM fill_mean m JOIN fill_zero z USING (alcaldia)
