"""Preparation of text corpora for training: filtering, deduplication,
pseudonyms, mixing and token output, each as a Spark job."""
