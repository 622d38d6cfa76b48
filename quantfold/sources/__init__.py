"""Readers for the raw tables, each with an explicit schema."""
