"""Train/test splitting, classifier training with Spark ML, game scoring and evaluation of the picks."""
