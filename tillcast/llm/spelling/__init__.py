"""Spelling variant detection: find corpus words at edit distance 1 from a much more frequent form."""
