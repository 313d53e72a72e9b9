"""Preparing text corpora for language-model training: filtering, duplicate
removal, secret scanning, tokenising, packing and vector search."""
