"""Whole jobs: from table locations to results."""
