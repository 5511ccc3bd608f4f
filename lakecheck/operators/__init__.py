"""DataFrame-to-DataFrame operators: silver cleaning, rules, reports, integrity, retrieval."""
