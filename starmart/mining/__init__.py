"""Co-occurrence and sequential pattern mining on song plays."""
