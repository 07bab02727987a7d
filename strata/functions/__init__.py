"""Column expressions: text, ids and keys, vectors, span payloads."""
