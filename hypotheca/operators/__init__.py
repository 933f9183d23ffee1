"""Relational building blocks that the domain jobs share."""
