-- uses: audit_table
SELECT id, consumo_real, desviacion FROM audit_table
