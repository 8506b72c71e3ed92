"""Tests of the named queries on small synthetic inputs with hand-computed expected results.

The inputs cover each query's ties and boundary values. Time-dependent cases use the queries' fixed
reference time, 2026-02-28 12:30.
"""
