"""Column-level building blocks: exact rounding and the risk rules."""
