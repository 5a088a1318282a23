WITH ms AS (
  SELECT m.*, CASE WHEN dd.dataset_id IS NULL THEN 'unknown_dataset'
                   WHEN len(m.coefs) <> dd.n_features THEN 'width'
                   WHEN len(list_filter(m.coefs, lambda x: x IS NULL OR isnan(x))) > 0 OR isnan(m.intercept) THEN 'bad_value'
              END AS reason
  FROM models m LEFT JOIN (SELECT dataset_id, n_features FROM datasets WHERE layout = 'dense') dd USING (dataset_id)),
cur AS (
  SELECT dataset_id, model_id, lam, coalesce(intercept, 0.0) AS intercept, coefs FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY trained_at DESC, model_id DESC) AS rn
    FROM ms WHERE reason IS NULL AND status = 'active') WHERE rn = 1),
long AS (SELECT dataset_id, method, model_id, generate_subscripts(coefs, 1) AS feature, unnest(coefs) AS c
         FROM ms WHERE reason IS NULL)
SELECT dataset_id, method, feature::INTEGER AS feature, avg(c) + 0.0 AS coef, count(DISTINCT model_id)::BIGINT AS n_models
FROM long GROUP BY dataset_id, method, feature
