"""Jobs that fit, compare and explain models."""
