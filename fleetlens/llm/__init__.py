"""Preparing text for training language models: filtering, deduplication,
decontamination, mixing, formatting and token files, over tables of documents,
pages, conversations and embeddings."""
