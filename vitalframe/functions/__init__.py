"""Column-level building blocks; none of them touches a DataFrame."""
