"""Readers for the play feed and lookup tables, and result-file sinks."""
