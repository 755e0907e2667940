"""Readers of the raw inputs: stored tables, listing pages, fetched documents and workbooks."""
