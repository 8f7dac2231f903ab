"""Jobs: each takes a session and the folder of landed and stored tables."""
