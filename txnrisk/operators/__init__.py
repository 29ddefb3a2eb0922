"""Operators over transfer legs and feature tables."""
