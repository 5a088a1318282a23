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
  FROM v WHERE reason IS NULL),
ms AS (
  SELECT m.*, CASE WHEN dd.dataset_id IS NULL THEN 'unknown_dataset'
                   WHEN len(m.coefs) <> dd.n_features THEN 'width'
                   WHEN len(list_filter(m.coefs, lambda x: x IS NULL OR isnan(x))) > 0 OR isnan(m.intercept) THEN 'bad_value'
              END AS reason
  FROM models m LEFT JOIN (SELECT dataset_id, n_features FROM datasets WHERE layout = 'dense') dd USING (dataset_id)),
cur AS (
  SELECT dataset_id, model_id, lam, coalesce(intercept, 0.0) AS intercept, coefs FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY trained_at DESC, model_id DESC) AS rn
    FROM ms WHERE reason IS NULL AND status = 'active') WHERE rn = 1),
s AS (SELECT c.dataset_id, cur.model_id, c.label, list_sum(list_transform(range(1, len(c.features) + 1), lambda i: c.features[i] * cur.coefs[i])) + cur.intercept AS margin
      FROM clean c JOIN cur USING (dataset_id) WHERE c.split = 'test')
SELECT dataset_id, model_id, count(*)::BIGINT AS n_test,
       count(*) FILTER (WHERE (CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END) = label)::BIGINT AS n_correct,
       count(*) FILTER (WHERE (CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END) = label) / count(*) AS accuracy
FROM s GROUP BY dataset_id, model_id
