-- uses: totals_excluding_land_use, current_totals
SELECT actor_id, year, units, datasource_id, amount AS reported, excluding_land AS computed,
       CASE WHEN reported IS NULL THEN 'no_total' WHEN computed IS NULL THEN 'no_sectors'
            WHEN abs(reported - computed) <= 0.01 * abs(reported) THEN 'agrees'
            ELSE 'differs' END AS status
FROM current_totals FULL JOIN totals_excluding_land_use USING (actor_id, year, units, datasource_id)
WHERE coalesce(amount, excluding_land) IS NOT NULL
