"""The curation and literature jobs, built from the operators."""
