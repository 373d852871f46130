"""Training and inference for the two gradient-boosted tree models, using Spark MLlib."""
