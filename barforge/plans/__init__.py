"""Jobs that chain operators with their reads, writes and reports, and the named queries."""
