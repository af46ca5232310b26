"""Declared input schemas, the feature table and the model registry."""
