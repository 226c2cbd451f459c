"""Validate, plan and process queued report requests."""
