"""Landed raw files in, observation tables and published CSV tables out."""
