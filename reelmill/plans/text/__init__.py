"""Word counts over plain text."""
