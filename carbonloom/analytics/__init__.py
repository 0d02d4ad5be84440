"""Analyses of the factor catalog and the estimates that go beyond the standard report."""
