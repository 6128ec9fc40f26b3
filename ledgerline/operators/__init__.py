"""DataFrame-to-DataFrame transformations: enrichment, ledger legs, run history,
notifications, data-quality reports, analytics, graph and classifier jobs."""
