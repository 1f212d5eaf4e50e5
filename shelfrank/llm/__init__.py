"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenisation.

Nothing else in the library depends on this package.
"""
