"""Link prediction: pair sampling, feature extraction and model training."""
