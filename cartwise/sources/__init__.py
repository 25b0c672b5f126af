"""Typed readers and writers for the shopper tables."""
