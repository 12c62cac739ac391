"""Preparing text for training language models: jobs over documents, pages and embeddings."""
