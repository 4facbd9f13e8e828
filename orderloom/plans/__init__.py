"""Load plans that transform order lines into dimension and fact rows."""
