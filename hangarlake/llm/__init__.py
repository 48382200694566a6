"""Text preprocessing for language-model training: extraction, filtering, deduplication, tokenization and packing.

Operators take and return DataFrames. Document operators read ``doc_id`` and ``text`` and ignore all
other columns, regardless of name. :mod:`hangarlake.llm.jobs` applies them to the tables in a corpus directory.
"""

from hangarlake.sources.workers import register_pickle_by_value

register_pickle_by_value(__name__)
