"""Readers for the inputs of the jobs: the quote topic, landing folders, stored pages, history."""
