"""Readers for the warehouse's inputs: bronze tables, CSV files and delivered lines."""
