"""Domain-independent operators that stay balanced under key skew."""
