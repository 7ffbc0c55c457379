"""Request log analytics for a small web service with a ping endpoint, a visit counter and a key-value store."""
