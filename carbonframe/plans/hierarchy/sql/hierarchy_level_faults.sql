WITH findings AS (
    SELECT a.id, a.type, a.is_part_of, a.sovereign_code, unnest([
        CASE WHEN a.type IN ('adm1', 'adm2', 'city') AND a.is_part_of IS NULL THEN 'no_parent' END,
        CASE WHEN a.is_part_of IS NOT NULL AND p.id IS NULL THEN 'unknown_parent' END,
        CASE WHEN p.type || '>' || a.type NOT IN (
            'planet>country', 'planet>territory', 'country>adm1', 'territory>adm1', 'adm1>adm2',
            'adm2>adm2', 'country>city', 'territory>city', 'adm1>city', 'adm2>city'
        ) THEN 'parent_type' END,
        CASE WHEN a.type IN ('adm1', 'adm2', 'city') AND left(a.id, 2) <> left(a.is_part_of, 2)
             THEN 'other_country' END,
        CASE WHEN a.is_part_of = a.id THEN 'own_parent' END,
        CASE WHEN a.sovereign_code IS NOT NULL
                  AND (a.type <> 'territory' OR s.type IS DISTINCT FROM 'country')
             THEN 'sovereign' END
    ]) AS rule
    FROM actor a
    LEFT JOIN actor p ON p.id = a.is_part_of
    LEFT JOIN actor s ON s.id = a.sovereign_code
)
SELECT id, type, rule, if(rule = 'sovereign', sovereign_code, is_part_of) AS value
FROM findings WHERE rule IS NOT NULL
