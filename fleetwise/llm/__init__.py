"""Corpus preparation for language-model training: quality and toxicity
scores, language identification, deduplication, decontamination, archives,
vector search and sequence packing. Nothing else in the library imports it."""
