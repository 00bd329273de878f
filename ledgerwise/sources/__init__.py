"""Readers for the stored tables, the decoded sheet tables and workbook files."""
