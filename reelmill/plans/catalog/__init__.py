"""Movie catalog pipeline: cleans raw crawled data and builds reports on the resulting table."""
