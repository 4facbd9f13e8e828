"""Warehouse maintenance: file compaction, archiving and referential integrity repairs."""
