"""DataFrame-to-DataFrame operators of the linkage and its audits."""
