"""Machine learning models trained on the catalog to infer metadata that parsers don't provide."""
