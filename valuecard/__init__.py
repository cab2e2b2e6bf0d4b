"""valuecard: a PySpark engine for scoring organisations on quality relative to cost.

Raw measure feeds are cleaned and reduced to one row per facility, joined onto a roster,
combined into quality and value scores, flagged for review and summarised into
benchmarks and dashboard tables. Entry points for every job are in
:mod:`valuecard.plans.catalog`; ``python -m valuecard JOB --input FOLDER`` runs one.
"""

__version__ = "0.1.0"
