"""Reading captured or live feeds and decoding their payloads."""
