"""Validate incoming order lines and load them into a star schema with Spark."""
