"""Jobs: each takes a session and the folder of raw tables and returns a DataFrame."""
