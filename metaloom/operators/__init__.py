"""DataFrame -> DataFrame steps of the crawls and audits."""
