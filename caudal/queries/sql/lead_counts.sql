SELECT count(*) FILTER (status = 'Nuevo') AS leads_pendientes, count(*) AS leads_totales FROM leads
