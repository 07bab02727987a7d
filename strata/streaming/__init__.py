"""Streaming forms of the lake jobs over landing folders."""
