-- uses: record_counts, lead_counts
SELECT * FROM record_counts POSITIONAL JOIN lead_counts
