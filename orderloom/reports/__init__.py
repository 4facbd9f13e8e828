"""Analytical reports and exports built on the star schema."""
