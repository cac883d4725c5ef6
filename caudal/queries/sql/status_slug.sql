-- uses: lead_listing
SELECT id, status, status_slug FROM lead_listing
