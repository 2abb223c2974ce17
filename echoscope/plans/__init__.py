"""Whole jobs: read inputs, run the operators, write outputs, survive restarts."""
