"""framelake: Spark jobs for a keyed record log of schema-framed Avro values.

Subpackages:

* ``functions`` — column expressions (varints, bytes, Kafka's partitioner)
  and the Avro schema model;
* ``operators`` — schema catalog, frame headers, decoder, encoder and
  shared helpers;
* ``sources`` — readers for the log, its archive and the other tables, and
  the folders jobs write to;
* ``plans`` — batch jobs;
* ``streaming`` — Structured Streaming jobs.

Every job is a function ``job(spark, data_dir, **params) -> DataFrame``.
"""
