-- uses: sovereign_status
SELECT line_id, subdivision_code, id AS country_id, type, sovereign_code
FROM subdivisions_raw JOIN sovereign_status ON id = country_code_alpha2
