"""Data sources and sinks: exports, topics, collections, stored tables and the console."""
