"""Preparation of text corpora for language-model training: token counts, byte-pair
encoding, deduplication, decontamination, personal data, quality and toxicity."""
