"""Crop and livestock production: reports over a star schema of yearly facts."""
