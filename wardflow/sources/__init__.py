"""Readers for the raw feed tables and the landed CSV lines."""
