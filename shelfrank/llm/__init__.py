"""Preparing training text for language models: cleaning, deduplication,
quality scoring, mixing and packing of document tables.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text`` (or
``page_id``, ``url`` and ``html``), ignores further columns and reads whole
texts. A null text counts as an empty one.
"""
