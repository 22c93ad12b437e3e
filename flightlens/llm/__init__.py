"""Preparation of text for language-model training: filtering, deduplication,
mixing, packing and search over documents, pages, conversations and vectors."""
