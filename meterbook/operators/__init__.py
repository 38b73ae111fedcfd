"""Building blocks: licence joins, workload metrics, billing scopes, usage
reports, mail landing and report history.  Each is a pure DataFrame function."""
