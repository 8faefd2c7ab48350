-- uses: preferred_source_series, current_context
WITH observed AS MATERIALIZED (
    SELECT actor_id, year, a.type, population, gdp, energy, tonnes_co2e / population AS per_person
    FROM preferred_source_series JOIN current_context USING (actor_id, year)
    JOIN actor a ON a.id = actor_id
    WHERE tonnes_co2e > 0 AND population > 0 AND gdp > 0 AND energy > 0
), placed AS (
    SELECT *, ln(population) AS x, ln(gdp) - ln(population) AS y, ln(energy) - ln(gdp) AS z
    FROM observed
), pairs AS (
    SELECT own.actor_id, year, peer.actor_id AS peer_id,
           sqrt((own.x - peer.x) ** 2 + (own.y - peer.y) ** 2 + (own.z - peer.z) ** 2) AS distance,
           own.per_person, peer.per_person AS peer_per_person
    FROM placed own JOIN placed peer USING (year, type)
    WHERE own.actor_id <> peer.actor_id
)
SELECT actor_id, year,
       (row_number() OVER (PARTITION BY actor_id, year ORDER BY distance, peer_id))::int AS peer_rank,
       peer_id, distance, per_person, peer_per_person
FROM pairs QUALIFY peer_rank <= 5
