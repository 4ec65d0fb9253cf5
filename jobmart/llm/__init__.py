"""Operators for preparing language-model training data: URL and quality
filters, near-duplicate groups, personal data, chat formatting, source
mixing, token counts, packing and document fingerprints.

Every operator takes DataFrames and returns DataFrames; ``jobmart.llm.jobs``
applies them to a folder of tables.
"""
