"""Whole jobs: the layered pipeline, incremental maintenance, and one function
per published query, each taking a session and the folder of input tables."""
