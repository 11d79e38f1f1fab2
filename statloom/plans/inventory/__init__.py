"""Data inventory across the modelling studies."""
