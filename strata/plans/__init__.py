"""The retail jobs: silver cleaning, the gold star schema, and the reports built on it."""
