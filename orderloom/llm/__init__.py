"""Text preprocessing for language-model training: filtering, deduplication, formatting, packing and sharding.

Document operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, they return each input
row once, including duplicates and null ids, and add their output columns to the input columns, overwriting any with
the same name. Null text is treated as having no words, and empty input produces empty output.
"""
