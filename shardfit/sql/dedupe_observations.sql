SELECT DISTINCT ON (obs_id) obs_id, dataset_id, split, label, features, observed_at, loaded_at
FROM observations ORDER BY obs_id
