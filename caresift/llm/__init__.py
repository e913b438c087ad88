"""Preparing text corpora for language-model training.

Each module holds one operator that works on any DataFrame with a text column:
toxicity scoring, sequence packing, secret detection, benchmark
decontamination, language identification, exact vector search, near-duplicate
and fingerprint grouping, token counting and alignment, hard-negative mining,
chat formatting and main-text extraction from web pages. ``jobs`` applies them
to a folder of Parquet tables.
"""
