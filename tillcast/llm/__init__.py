"""Text corpus preprocessing for language model training, from web archives to token IDs.

Nothing else in the library depends on this subpackage.
"""
