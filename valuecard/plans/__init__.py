"""The scorecard jobs: the hospital preset, loads, master, reports, audits, serving,
publishing, estimates, and one entry point per job in ``catalog``."""
