-- uses: chosen_subdivisions
SELECT *, row_number() OVER (ORDER BY type, id) AS position FROM chosen_subdivisions
