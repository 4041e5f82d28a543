"""Writers: file-backed and Kafka topics, JSON archives, JDBC tables, keyed merges."""
