"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenization and packing.

Document operators take a DataFrame with ``doc_id bigint`` and ``text string`` and read only the columns they specify,
so additional columns may have any name. Nothing else in the library imports this subpackage.
"""
