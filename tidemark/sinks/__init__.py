"""Writers: files, topics, key-value hashes, document indexes and keyed tables."""
