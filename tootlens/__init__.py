"""tootlens: hashtag and sentiment analytics over social-media posts on Spark.

The package turns a feed of nested statuses and the JSON message topics built
from it into hashtag rankings, sentiment scores and labels, trends and
dashboard snapshots.  Everything is expressed with the DataFrame API so that
Catalyst plans it and the same operators run on batch tables and on
Structured Streaming micro-batches.

Layout:

* ``tootlens.schemas``     -- record shapes of the feed, the topics and the lexicon
* ``tootlens.functions``   -- column expressions (HTML, record fields, JSON, labels)
* ``tootlens.operators``   -- DataFrame -> DataFrame operators
* ``tootlens.sources``     -- table, file and Kafka readers
* ``tootlens.sinks``       -- Kafka, folder, console and snapshot writers
* ``tootlens.streaming``   -- long-running Structured Streaming jobs
* ``tootlens.plans``       -- named end-to-end queries taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
