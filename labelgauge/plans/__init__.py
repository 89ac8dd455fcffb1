"""Whole jobs composed from operators: reports, request runs, dataset queries."""
