"""Readers and writers for the search API, topics, the lake, warehouse tables and bulk indexing files."""
