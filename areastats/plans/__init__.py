"""Whole jobs over a folder of raw feeds: the registered queries, the database build and exports."""
