"""Schema catalog, framing, decoding, encoding and shared DataFrame helpers."""
