"""corpusmill: turn question-and-answer dumps into a document corpus with PySpark.

The library lands questions and answers fetched by tag, keeps the raw API
responses so cleaning can be redone, and joins them into one document per
question holding its title, question body and best answer. Around that core it
offers HTML-to-text cleaning, per-tag rewrites, incremental refresh with
Structured Streaming, corpus profiling, deduplication, link analysis and batch
keyword retrieval with its evaluation.

Layout:

- ``sources``: table readers with fixed schemas, the raw zone, JSON envelope
  files, document sinks and keyed tables.
- ``functions``: column expressions (HTML to text, entities, tokens, tags).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: whole jobs, one function per job, taking a session and the folder
  holding the tables.
- ``streaming``: incremental and continuous versions of the jobs.
"""

__all__ = ["schemas"]
