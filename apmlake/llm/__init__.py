"""Corpus preparation for language-model training: scoring, near-duplicates,
personal data, secrets, packing, search, licences, toxicity and decontamination."""
