"""Readers for stored tables, folders of files, instrument exports and workbooks."""
