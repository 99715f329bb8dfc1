"""Preparation of text corpora for language-model training: scoring and
filtering documents, removing copies, tokenizing and packing, as Spark jobs."""
