"""Readers for the landed tables and the raw documents inside them."""
