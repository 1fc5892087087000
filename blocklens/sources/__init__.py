"""Data sources and sinks: census tables, persisted tables, exports and scratch storage."""
