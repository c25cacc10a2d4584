SELECT name, cadence, CAST(step AS INTEGER) AS step, latest + to_seconds(step * every) AS due_at
FROM (SELECT name, max(snap_timestamp) AS latest FROM readings GROUP BY name),
     (VALUES ('daily', 86400), ('five_minutes', 300)) cadences (cadence, every),
     generate_series(1, 5) steps (step)
WHERE name IS NOT NULL AND latest IS NOT NULL
