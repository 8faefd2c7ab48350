-- uses: kaya_factors
SELECT * EXCLUDE (weight) FROM (
    SELECT b.actor_id, b.year, b.units, b.datasource_id, a.year AS from_year,
           b.amount - a.amount AS total_change,
           if(total_change = 0, a.amount, total_change / ln(b.amount / a.amount)) AS weight,
           weight * ln(b.population / a.population) AS population_effect,
           weight * ln(b.gdp_per_person / a.gdp_per_person) AS wealth_effect,
           weight * ln(b.energy_per_gdp / a.energy_per_gdp) AS energy_effect,
           weight * ln(b.emissions_per_energy / a.emissions_per_energy) AS carbon_effect
    FROM kaya_factors b
    ASOF JOIN kaya_factors a ON a.actor_id = b.actor_id AND a.units = b.units
         AND a.datasource_id = b.datasource_id AND b.year > a.year
)
