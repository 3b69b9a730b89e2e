"""Utilities for distributing work evenly when keys are skewed."""
