"""Named jobs and reports: each takes a session and the folder of landed tables."""
