"""Continuous harmonization of files as they land."""
