"""DataFrame operators of the reliability analysis."""
