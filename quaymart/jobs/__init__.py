"""Whole jobs, from their input to their result as read back.

Each takes a session and the location of its input tables, which it never changes. What it
writes goes to ``output``, or else to a new folder in the cluster's shared checkpoint folder.
"""
