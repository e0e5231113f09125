WITH teams AS (
    SELECT billing_period, team, sum(cost) AS cost
    FROM {{priced_records}}
    LEFT JOIN {{record_teams}} USING (record_id)
    GROUP BY ALL
), months AS (
    SELECT *, coalesce(sum(cost) FILTER (team IS NULL) OVER same_month, 0)::DOUBLE AS teamless,
           sum(cost) FILTER (team IS NOT NULL AND cost > 0) OVER same_month AS positive
    FROM teams
    WINDOW same_month AS (PARTITION BY billing_period)
)
SELECT billing_period, team, if(team IS NULL, 0, cost) AS direct_cost,
       CASE WHEN team IS NULL THEN teamless
            WHEN cost > 0 THEN teamless * cost / positive ELSE 0 END AS shared_cost,
       direct_cost + shared_cost AS total_cost
FROM months
WHERE team IS NOT NULL OR positive IS NULL
