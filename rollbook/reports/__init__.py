"""Scheduled reports for course owners and tenant administrators."""
