-- Each record that gets a prediction, with its workspace's commonest earlier team as a guess.
WITH records AS (FROM {{usage_records}} LEFT JOIN {{record_teams}} USING (record_id)),
past AS (FROM records WHERE usage_date < DATE '2025-05-01' AND team IS NOT NULL),
commonest AS (
    SELECT workspace_id, first(team ORDER BY votes DESC, team) AS guess
    FROM (SELECT workspace_id, team, count(*) AS votes FROM past GROUP BY ALL)
    GROUP BY workspace_id
)
SELECT record_id, team AS tagged_team,
       coalesce(guess, (SELECT team FROM past GROUP BY team ORDER BY count(*) DESC, team LIMIT 1))
           AS guessed_team
FROM records
LEFT JOIN commonest USING (workspace_id)
WHERE usage_date >= DATE '2025-05-01'
