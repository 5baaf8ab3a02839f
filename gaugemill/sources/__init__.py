"""Readers for the sample archive, the live feeds and recorded tables."""
