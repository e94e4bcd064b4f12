"""Web archive support: read the legacy ARC format, read and write WARC, and convert ARC to WARC."""
