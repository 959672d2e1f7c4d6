"""Operators for preparing text corpora and embeddings as language-model training data."""
