"""Composed jobs: the nightly cube loads and the morning feed and app reports."""
