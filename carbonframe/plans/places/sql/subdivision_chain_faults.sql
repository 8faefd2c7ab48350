-- uses: subdivision_chains, country_codes
SELECT c.id, if(c.beyond = c.id, 'on_cycle', 'below_cycle') AS fault,
       min(w.ancestor_id) AS culprit_id
FROM subdivision_chains c JOIN subdivision_ancestors w ON w.id = c.beyond
GROUP BY ALL
UNION ALL
SELECT c.id, 'no_country', last_id
FROM subdivision_chains c ANTI JOIN country_codes k ON k.id = c.beyond WHERE NOT looped
