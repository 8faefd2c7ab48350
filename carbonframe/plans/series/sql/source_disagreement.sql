-- uses: current_totals
WITH gaps AS (
    SELECT a.datasource_id AS source_a, b.datasource_id AS source_b, actor_id,
           if(a.amount = b.amount, 0,
              2 * abs(a.amount - b.amount) / (abs(a.amount) + abs(b.amount))) AS gap
    FROM current_totals a JOIN current_totals b USING (actor_id, year, units)
    WHERE a.datasource_id < b.datasource_id
)
SELECT source_a, source_b, count(*) AS comparisons, count(DISTINCT actor_id) AS actors,
       avg(gap) AS mean_gap, median(gap) AS median_gap, max(gap) AS max_gap
FROM gaps GROUP BY ALL
