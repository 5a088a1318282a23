WITH d AS (SELECT DISTINCT ON (obs_id) * FROM observations ORDER BY obs_id),
ds AS (SELECT dataset_id, n_features FROM datasets WHERE layout = 'dense'),
v AS (
  SELECT d.*, ds.n_features, lower(trim(d.split, ' '||chr(9)||chr(10)||chr(13))) AS norm_split,
         CASE WHEN ds.dataset_id IS NULL THEN 'unknown_dataset'
              WHEN d.label IS NULL OR d.label NOT IN (0.0, 1.0) THEN 'label'
              WHEN d.features IS NULL THEN 'features_null'
              WHEN len(d.features) <> ds.n_features THEN 'width'
              WHEN len(list_filter(d.features, lambda x: x IS NULL OR isnan(x))) > 0 THEN 'bad_value'
              WHEN d.split IS NULL OR lower(trim(d.split, ' '||chr(9)||chr(10)||chr(13))) NOT IN ('train', 'test') THEN 'split'
         END AS reason
  FROM d LEFT JOIN ds USING (dataset_id)),
clean AS (
  SELECT obs_id, dataset_id, norm_split AS split, label, features, observed_at, loaded_at
  FROM v WHERE reason IS NULL)
SELECT obs_id, dataset_id, list_append(features, 1.0) AS features FROM clean
