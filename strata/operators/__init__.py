"""Reusable DataFrame operators: reductions, chunking, embedding, fetch, graphs, similarity."""
