"""laborlens: labor-market analytics on Spark.

Reads job postings, raw posting feeds, completions (graduation) lines and
employment statistics lines; selects computing postings; ranks the skills they
mention by TF-IDF against a keyword dictionary; and projects graduate supply,
job counts and openings.  Every step is a lazy DataFrame transformation built
from Spark's own expressions, so the same code runs on a laptop or a cluster.

Layout:
  laborlens.functions  column expressions (tokenizing, hashing, parsing)
  laborlens.sources    readers and writers (tables, JSON feeds, text sinks)
  laborlens.operators  DataFrame -> DataFrame building blocks
  laborlens.plans      end-to-end jobs over a folder of tables
  laborlens.streaming  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
