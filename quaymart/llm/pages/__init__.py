"""URL filtering and HTML main-text extraction for raw web pages."""
