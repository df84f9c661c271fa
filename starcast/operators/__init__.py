"""Collaborative filtering as DataFrame transformations."""
