"""Click models on Spark MLlib: feature vectors, tree learners and validation strategies."""
