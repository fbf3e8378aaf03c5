"""Reusable distributed operators built from DataFrame calls."""
