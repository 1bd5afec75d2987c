"""Readers for extracts, workbooks, portal sheets and CSV folders, plus relational database import and export."""
