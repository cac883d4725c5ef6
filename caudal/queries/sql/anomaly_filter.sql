SELECT * EXCLUDE (es_anomalia) FROM anomalias WHERE es_anomalia
