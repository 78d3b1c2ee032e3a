"""Models trained on the logs. Results are deterministic for a given input."""

# Use as the iteration limit so that the convergence tolerance determines when training stops.
UNLIMITED = 2**31 - 1
