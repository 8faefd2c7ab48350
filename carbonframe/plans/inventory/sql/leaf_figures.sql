-- uses: current_emissions
SELECT c.* FROM current_emissions c
WHERE c.sector IN (SELECT id FROM sector EXCEPT SELECT parent_id FROM sector)
