"""DataFrame transformations that build the tables, reports and audits."""
