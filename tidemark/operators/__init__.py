"""Relational building blocks: top k, accept/reject routing and offset-range sets."""
