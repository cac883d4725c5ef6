-- uses: lead_append
SELECT * FROM leads UNION ALL SELECT * FROM lead_append
