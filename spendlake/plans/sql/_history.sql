history AS (FROM interactions UNION ALL BY NAME FROM early_interactions)
