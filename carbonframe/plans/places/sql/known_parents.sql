-- uses: country_codes
SELECT id FROM country_codes
UNION ALL SELECT subdivision_code FROM subdivisions_raw WHERE subdivision_code <> ''
