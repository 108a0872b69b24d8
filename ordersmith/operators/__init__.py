"""Generic DataFrame operators: filters, parent checks, keep-best, ranked top-k, checks."""
