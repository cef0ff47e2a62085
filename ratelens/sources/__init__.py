"""Readers for the surveillance tables and for landed CSV extracts."""
