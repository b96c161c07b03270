"""Corpus preparation for language-model training: filtering, deduplication, counting and mixing.

Operators take a DataFrame with ``doc_id`` and ``text``. Extra columns with any name are safe.
Unless documented otherwise, null text is treated as empty, each input row produces one output row,
duplicate rows produce identical results, and empty input produces empty output.
"""
