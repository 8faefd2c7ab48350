-- uses: country_actors, sourced_subdivisions
SELECT * FROM country_actors UNION ALL BY NAME SELECT * FROM sourced_subdivisions
