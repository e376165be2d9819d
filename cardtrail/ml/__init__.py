"""Feature engineering, model training and model selection. All fitted objects are ``pyspark.ml`` stages."""
