"""Operators that prepare text and embeddings for language-model training, each in a module of its own."""
