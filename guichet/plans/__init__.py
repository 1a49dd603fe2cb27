"""Batch jobs: each reads its sources once, applies the operators and writes its outputs."""
