"""Building training data for language models from web pages and documents.

Operators that each take and return DataFrames: web archives, token files,
main-text extraction, benchmark decontamination, language-model scores,
quality rules, toxicity, licence scans, source mixing, near-duplicate joins,
ranked search, manifests and the removal of repeated passages.  Nothing else in the library imports this package.
"""
