"""Data sources and sinks: table definitions, input folders, the store and the page decoders."""
