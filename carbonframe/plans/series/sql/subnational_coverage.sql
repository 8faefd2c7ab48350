-- uses: current_totals
SELECT t.*, count(*) AS children, count(c.amount) AS reporting, sum(c.amount) AS children_amount,
       sum(c.amount) / nullif(t.amount, 0) AS coverage
FROM current_totals t
JOIN actor parent ON parent.id = t.actor_id
JOIN actor child ON child.is_part_of = parent.id AND child.id <> parent.id
LEFT JOIN current_totals c ON c.actor_id = child.id AND c.year = t.year AND c.units = t.units
     AND c.datasource_id = t.datasource_id
GROUP BY t.actor_id, t.year, t.units, t.datasource_id, t.amount
