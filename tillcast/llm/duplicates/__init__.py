"""Near-duplicate detection using a chosen-path set similarity join on MinHash signatures."""
