"""Readers for raw tables and storage for job output."""
