"""ALS models: fitting, scoring, top-N recommendation, tuning and persistence."""
