"""Data quality audits of the store and its inputs: revisions, mismatches and recurring failures."""
