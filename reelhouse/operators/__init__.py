"""Reusable DataFrame operators: loads, relational building blocks, audits,
history, graph, sketches and text."""
