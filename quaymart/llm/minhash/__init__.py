"""Near-duplicate detection by banded MinHash with sequential Bayesian verification."""
