-- uses: current_totals, current_context
SELECT t.*, population, gdp / population AS gdp_per_person, energy / gdp AS energy_per_gdp,
       amount / energy AS emissions_per_energy
FROM current_totals t JOIN current_context USING (actor_id, year)
WHERE amount > 0 AND population > 0 AND gdp > 0 AND energy > 0
