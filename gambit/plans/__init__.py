"""Composed jobs, and entry points that run them over a folder of input tables."""
