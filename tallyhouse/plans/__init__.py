"""Execution planning utilities: sizing, materialization of intermediate results and concurrency."""
