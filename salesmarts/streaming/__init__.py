"""Summaries kept current from a stream of landed rows."""
