-- uses: chosen_subdivisions
SELECT *, 'codebook:subdivisions' AS datasource_id FROM chosen_subdivisions
