"""DataFrame-to-DataFrame operators: catalog lookups, tagging, profiles, bitmap indexes, audiences."""
