"""Table-level jobs over a folder of topic dumps, and their reference SQL."""
