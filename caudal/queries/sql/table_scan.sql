SELECT * FROM anomalias
