"""DataFrame transformations from bronze documents to silver rows, facts and the report."""
