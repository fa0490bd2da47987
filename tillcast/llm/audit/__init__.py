"""Audit how the filters in a data cleaning pipeline overlap and what each removes under every ordering."""
