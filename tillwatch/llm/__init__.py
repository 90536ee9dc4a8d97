"""Text preprocessing for language-model training: filtering, deduplication, formatting, packing and archiving.

Nothing else in the library imports this package.
"""
