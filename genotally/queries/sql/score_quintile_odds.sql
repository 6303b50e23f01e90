-- uses: ranked_scores
WITH quintiles AS (
    SELECT
        list_name,
        quintile::INTEGER AS quintile,
        count(*) AS n_persons,
        count(*) FILTER (phenotype = 2) AS n_cases,
        count(*) FILTER (phenotype = 1) AS n_controls
    FROM (
        SELECT *, 5 * (rank() OVER (scale ORDER BY level) - 1) // count(*) OVER scale + 1
            AS quintile
        FROM ranked_scores
        WINDOW scale AS (PARTITION BY cohort, list_name)
    )
    GROUP BY ALL
)
SELECT q.*, q.n_cases * low.n_controls / nullif(q.n_controls * low.n_cases, 0) AS odds_ratio
FROM quintiles q JOIN quintiles low ON low.list_name = q.list_name AND low.quintile = 1
