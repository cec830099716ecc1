-- Newest run with a saved model.
SELECT run_id, trained_at, model_path, threshold
FROM model_runs WHERE model_path IS NOT NULL
ORDER BY trained_at DESC, run_id DESC LIMIT 1
