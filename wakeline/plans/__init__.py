"""Batch jobs that tie sources and operators together. They take paths and write results."""
