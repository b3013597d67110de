"""Text corpus preparation for language-model training: filtering, deduplication and packaging.

The operators take and return DataFrames; :mod:`shelfrank.llm.jobs` runs them on a data directory.
Nothing else in the library depends on this package.
"""
