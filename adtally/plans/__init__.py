"""Whole jobs: poll merges, rate and label loads, report refreshes and exports."""
