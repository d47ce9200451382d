"""End-to-end jobs: each takes a session and the folder holding the input
tables and returns the result DataFrame (lazy unless the job must write)."""
