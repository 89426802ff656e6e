"""Batch document retrieval: embeddings, exact nearest neighbours, prompts."""
