"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames: near-duplicate search over
texts and embeddings, URL reputation, source mixing, benchmark
decontamination, chat formatting, sharding, toxicity scores, archive audits,
main-text extraction, repair of conversations, repeated passages and the alignment
of tokenizers.
"""
