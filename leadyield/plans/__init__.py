"""Data mart tables and views, and the jobs that build and refresh them."""
