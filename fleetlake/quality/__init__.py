"""Data-quality audits of the feed, the raw layer and the warehouse."""
