"""Readers and writers for sheets, flat files, workbooks, messages and databases."""
