"""Readers for landed API responses and stored warehouse tables."""
