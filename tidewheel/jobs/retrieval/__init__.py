"""Retrieval-augmented generation (RAG): embed, index, search, prompt and generate."""
