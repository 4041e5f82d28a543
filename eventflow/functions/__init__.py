"""Column functions: tokenizing, parsing delimited and JSON payloads, time columns."""
