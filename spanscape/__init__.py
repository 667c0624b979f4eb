"""Spanscape: turn application trace spans into software-landscape records with Spark.

A span says that one method of one class in one application on one host started at
one instant, inside one landscape (a tenant, named by an opaque token).  A landscape
record is the flat, denormalised form of that fact.  The package offers DataFrame
operators shared by batch jobs and Structured Streaming:

* ``functions``  -- Column expressions: epoch milliseconds, operation-name parts,
  the keyed-producer partition hash.
* ``operators``  -- DataFrame -> DataFrame steps: validation, conversion, keying,
  landscape structure, throughput blocks, consumer offsets.
* ``sources``    -- the span topic (Kafka or files), the schema-registry table, the
  Avro wire codec, JSON record samples.
* ``streaming``  -- long-running services: the reconstruction stream, file
  conversion, structure maintenance and throughput measurement.
* ``plans``      -- ready-made jobs that read a folder of tables and return a
  DataFrame, one per supported query.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
