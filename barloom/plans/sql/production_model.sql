SELECT * FROM model_versions WHERE stage = 'Production' ORDER BY model_version DESC LIMIT 1
