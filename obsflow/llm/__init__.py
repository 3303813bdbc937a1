"""Preparation of text corpora for language-model training: extraction, filtering,
de-duplication, decontamination and tokenising, each as a DataFrame-to-DataFrame operator."""
