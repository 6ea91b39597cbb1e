"""Preparing text for language-model training: filtering, deduplication,
decontamination, anonymisation, formatting and tokenising of documents."""
