"""Text preprocessing for language-model training: filtering, deduplication, tokenization and archives.

The rest of the library does not depend on this package.
"""
