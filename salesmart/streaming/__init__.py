"""Landed files processed as a stream, each file exactly once."""
