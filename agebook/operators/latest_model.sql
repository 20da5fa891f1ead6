-- The newest model record of each tenant.
SELECT client_id, model_id, version, status, created_at, training_samples, classifier_path, regressor_path
FROM model_registry
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY created_at DESC, model_id DESC) = 1
