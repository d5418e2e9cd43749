"""strata: a retail lakehouse on Apache Spark.

Raw CSV deliveries of categories, stores, products, sales and warranty claims land in an
append-only bronze layer, are cleaned and typed into silver, and are modelled into a gold star
schema: type 1 dimensions, a surrogate-keyed product dimension and a sales fact. Every step is
a DataFrame or Structured Streaming job, so Catalyst plans it and the cluster runs it.

Subpackages:

* ``functions``: column rules that type delivered text (dates, integers, product names).
* ``operators``: generic DataFrame operators (latest row per key, type 1 merges, surrogate
  keys, data-quality profiles, size-checked broadcasts).
* ``sources``: bronze reading, incremental CSV ingest and catalog table management.
* ``plans``: the silver, gold and reporting jobs of the retail model.
* ``streaming``: checkpointed streaming upserts, deduplication and watermarked counts.
"""

__version__ = "0.1.0"
