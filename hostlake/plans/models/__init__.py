"""Models trained on historical fleet data. Each is fitted, saved and then reloaded for inference."""
