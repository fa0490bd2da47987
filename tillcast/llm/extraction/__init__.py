"""Main-content extraction from web pages, using a recurrent model to label their text blocks."""
