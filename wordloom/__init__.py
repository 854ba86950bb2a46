"""wordloom: text analytics on Apache Spark.

Two jobs are built from composable DataFrame operators:

* collocation mining (``wordloom.plans.collocations``): yearly 2-gram count
  lines become the most strongly associated word pairs of each decade,
  scored by normalised pointwise mutual information (NPMI);
* review analysis (``wordloom.plans.reviews``): JSON Lines review files
  submitted by clients get a sentiment label, named entities and a sarcasm
  verdict, and are written as one CSV summary and one HTML report per file,
  in batch or as a Structured Streaming service (``wordloom.streaming``).
"""

__version__ = "0.1.0"
