"""labledger: laboratory-compliance records as Spark DataFrame jobs.

Research entities run laboratories and experiments, inspectors inspect the
laboratories, facilitators review inspections and investigate incidents, and
administrators approve experiments.  This package turns that record keeping
into distributed jobs: work queues and lookups (``plans.queues``,
``plans.lookups``), data-quality reports (``plans.checks``), validated change
batches driven by web-form posts (``plans.writes``, ``plans.workflows``),
streaming forms of the write and audit jobs (``streaming``) and seeded
generation of related test tables (``plans.synth``).

``labledger.jobs`` holds one ready-to-run function per query, taking a
``SparkSession`` and the folder that holds the tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
