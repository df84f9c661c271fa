"""Query plans that stay balanced under key skew."""
