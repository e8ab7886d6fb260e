"""aurochs: batch and streaming analytics jobs expressed as Spark DataFrame plans.

The package is organised by layer:

* ``functions``  -- ``Column -> Column`` expressions (tokenizers, hashes, folds).
* ``sources``    -- readers and writers (tables, text files, lookups, archives, sinks).
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks per domain.
* ``plans``      -- named end-to-end queries taking ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming forms of the jobs.
"""

__version__ = "0.1.0"
