"""End-to-end jobs.  Each job is a function of (spark, base_dir) that reads the tables it needs
from ``base_dir`` and returns its result as a DataFrame; the operators it is built from are
importable on their own."""
