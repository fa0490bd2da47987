"""Web archive (WARC 1.1) support: the record format, a Spark data source, and page archiving."""
