"""Readers for the input tables, each with a fixed schema."""
