"""Schemas and readers for the platform's tables."""
