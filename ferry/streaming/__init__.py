"""The topic connector on Structured Streaming: routing, pass-through,
deduplication, running counts, and the runners that drive them."""
