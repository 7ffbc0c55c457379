"""Streaming jobs that incrementally update stored tables.

Rows may arrive arbitrarily late or more than once, so there are no watermarks. A late row updates the
stored result instead of being dropped.
"""
