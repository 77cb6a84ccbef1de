"""Batch jobs that run the flight plans and write tables and models to an output folder."""
