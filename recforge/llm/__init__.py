"""Preparation of text corpora for language-model training: filtering, deduplication,
decontamination, mixing and tokenised output, as jobs over a table of documents."""
