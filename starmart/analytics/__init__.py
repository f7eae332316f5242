"""Reports on listening, sessions, subscribers and the catalogue."""
