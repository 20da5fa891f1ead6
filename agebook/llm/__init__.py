"""Corpus preparation for language-model training: near-duplicate removal,
toxicity and language scoring, token counting, packing, language models,
URL rules and vector search, each a Spark job over whole tables.
"""
